-- The feed without repeats.
SELECT DISTINCT * FROM deliveries_raw
