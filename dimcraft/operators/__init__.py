"""DataFrame -> DataFrame operators: change-log cleanup, SCD1, SCD2, serving, checks."""
