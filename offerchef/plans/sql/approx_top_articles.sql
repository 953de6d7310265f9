-- approx top articles: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
),
c AS (SELECT opco, material_number, count(*) AS n FROM keyed WHERE material_number IS NOT NULL GROUP BY ALL),
t AS (SELECT opco, count(*) AS total FROM keyed WHERE material_number IS NOT NULL GROUP BY ALL)
SELECT c.opco, c.material_number, CAST(c.n AS DOUBLE) AS n_lines_est FROM c JOIN t USING (opco) WHERE c.n >= 0.01 * t.total
