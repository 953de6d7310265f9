-- basket changes: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  
),
hier AS (
  SELECT h.opco, ltrim(h.article_number, '0') AS k, h.article_number, h.department,
         EXISTS (SELECT 1 FROM food_departments f WHERE f.opco = h.opco AND f.department = h.department) AS is_food
  FROM article_hierarchy h WHERE h.article_number IS NOT NULL
), names AS (
  SELECT opco, ltrim(article_number, '0') AS k, article_ft FROM articles WHERE article_number IS NOT NULL
), lines AS (
  SELECT o.*, h.article_number, h.department, h.is_food, n.article_ft
  FROM keyed o JOIN hier h ON h.opco = o.opco AND h.k = o.material_number
  JOIN names n ON n.opco = h.opco AND n.k = h.k
), kept AS (
  SELECT l.* FROM lines l JOIN market_profiles mp ON mp.opco = l.opco WHERE l.is_food OR NOT mp.food_filter
),
cust AS (
  SELECT DISTINCT opco, process_date, customer_hash FROM keyed
), baskets AS (
  SELECT c.opco, c.process_date, c.customer_hash,
         coalesce(list(k.article_ft ORDER BY k.article_ft ASC NULLS FIRST) FILTER (WHERE k.opco IS NOT NULL),
                  []::VARCHAR[]) AS items
  FROM cust c LEFT JOIN kept k
    ON k.opco = c.opco AND k.process_date = c.process_date AND k.customer_hash = c.customer_hash
  GROUP BY c.opco, c.process_date, c.customer_hash
)
SELECT b.opco, b.process_date, b.customer_hash,
       CASE WHEN p.opco IS NULL THEN 'new' WHEN p.items = b.items THEN 'same' ELSE 'changed' END AS status
FROM baskets b LEFT JOIN baskets p
  ON p.opco = b.opco AND p.process_date = b.process_date - INTERVAL 1 DAY AND p.customer_hash IS NOT DISTINCT FROM b.customer_hash
