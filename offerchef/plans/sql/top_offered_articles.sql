-- top offered articles: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
),
c AS (
  SELECT opco, process_date, material_number, count(*) AS n_lines, count(DISTINCT customer_hash) AS n_customers
  FROM keyed WHERE material_number IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY opco, process_date ORDER BY n_lines DESC, material_number ASC) AS INTEGER) AS rank
  FROM c
)
SELECT opco, process_date, rank, material_number, n_lines, n_customers FROM r WHERE rank <= 10
