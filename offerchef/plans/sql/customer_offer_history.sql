-- customer offer history: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
)
SELECT opco, customer_hash, count(DISTINCT process_date) AS days, count(*) AS n_lines,
       count(DISTINCT material_number) AS n_materials, min(process_date) AS first_day, max(process_date) AS last_day
FROM keyed WHERE customer_hash IS NOT NULL GROUP BY opco, customer_hash
