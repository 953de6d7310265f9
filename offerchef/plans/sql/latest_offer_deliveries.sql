-- latest offer deliveries: reference result over the input tables.
WITH d AS (
  SELECT source_file, loaded_at, count(*) AS n FROM offer_allocations GROUP BY ALL
)
SELECT source_file, count(*) AS n_deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at,
       arg_max(n, loaded_at) AS rows_latest, sum(n) AS rows_all
FROM d GROUP BY source_file
