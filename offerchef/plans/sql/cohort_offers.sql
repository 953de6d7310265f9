-- cohort offers: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  WHERE o.opco = 'RS' AND o.process_date = DATE '2024-05-08'
),
cohort AS (
  SELECT customer_hash, CAST(row_number() OVER (ORDER BY customer_hash ASC NULLS LAST) AS INTEGER) AS cohort_rank
  FROM (SELECT DISTINCT customer_hash FROM keyed ORDER BY customer_hash ASC NULLS LAST LIMIT 20)
)
SELECT o.promotion_header_id, o.customer_hash, o.material_number
FROM keyed o WHERE o.customer_hash IN (SELECT customer_hash FROM cohort WHERE customer_hash IS NOT NULL)
