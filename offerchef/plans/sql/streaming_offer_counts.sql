-- streaming offer counts: reference result over the input tables.
SELECT opco, process_date, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT (source_file, loaded_at)) AS n_deliveries, max(loaded_at) AS last_loaded_at
FROM offer_allocations GROUP BY opco, process_date
