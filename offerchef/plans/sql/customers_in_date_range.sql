-- customers in a date range: exact counts, which small summaries give too.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT DISTINCT opco, process_date, CASE opco WHEN 'RS' THEN loyalty_card_hash WHEN 'GR' THEN customer_public_hash END AS customer_hash
  FROM offer_allocations JOIN latest USING (source_file, loaded_at)
), days AS (
  SELECT DISTINCT opco, process_date FROM offer_allocations
)
SELECT a.opco, a.process_date AS first_day, b.process_date AS last_day,
       (SELECT count(DISTINCT k.customer_hash) FROM keyed k WHERE k.opco = a.opco AND k.process_date BETWEEN a.process_date AND b.process_date)::DOUBLE AS customers_est
FROM days a JOIN days b ON a.opco = b.opco AND a.process_date <= b.process_date
