-- recipe coverage by day: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
),
cust AS (SELECT DISTINCT opco, process_date, customer_hash FROM keyed),
good AS (SELECT DISTINCT opco, process_date, customer_hash FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '')
SELECT c.opco, c.process_date, count(*) AS customers, count(g.opco) AS with_recipe, count(g.opco) / count(*) AS coverage
FROM cust c LEFT JOIN good g ON g.opco = c.opco AND g.process_date = c.process_date
  AND g.customer_hash IS NOT DISTINCT FROM c.customer_hash
GROUP BY c.opco, c.process_date
