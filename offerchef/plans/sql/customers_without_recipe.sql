-- customers without recipe: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
),
cust AS (SELECT DISTINCT opco, process_date, customer_hash FROM keyed),
good AS (SELECT DISTINCT opco, process_date, customer_hash FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> ''),
att AS (SELECT opco, process_date, customer_hash, count(*) AS attempts FROM (SELECT DISTINCT * FROM recipe_replies) GROUP BY ALL)
SELECT c.opco, c.process_date, c.customer_hash, coalesce(a.attempts, 0) AS attempts
FROM cust c
LEFT JOIN att a ON a.opco = c.opco AND a.process_date = c.process_date AND a.customer_hash IS NOT DISTINCT FROM c.customer_hash
WHERE NOT EXISTS (SELECT 1 FROM good g WHERE g.opco = c.opco AND g.process_date = c.process_date
                  AND g.customer_hash IS NOT DISTINCT FROM c.customer_hash)
