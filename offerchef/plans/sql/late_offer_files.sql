-- late offer files: reference result over the input tables.
WITH d AS (
  SELECT source_file, loaded_at, min(process_date) AS process_date, count(*) AS n_rows FROM offer_allocations GROUP BY ALL
), l AS (SELECT source_file, max(loaded_at) AS latest FROM offer_allocations GROUP BY ALL)
SELECT d.source_file, d.loaded_at, d.process_date,
       CAST(date_diff('day', d.process_date, CAST(timezone('UTC', d.loaded_at) AS DATE)) AS INTEGER) AS days_late,
       d.n_rows, d.loaded_at < l.latest AS superseded
FROM d JOIN l USING (source_file)
WHERE CAST(timezone('UTC', d.loaded_at) AS DATE) > d.process_date
