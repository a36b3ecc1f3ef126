-- Day-by-day replay from empty ends equal to a full refresh.
SELECT * FROM ({{scd1_full_refresh}})
