-- Day-by-day touched-key rebuilds from empty end equal to a full refresh.
SELECT * FROM ({{scd2_full_refresh}})
