-- food filter impact: reference result over the input tables.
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
cust AS (SELECT DISTINCT opco, process_date, customer_hash FROM keyed),
flags AS (
  SELECT opco, process_date, customer_hash, bool_or(is_food) AS has_food
  FROM lines WHERE customer_hash IS NOT NULL GROUP BY ALL
), per AS (
  SELECT c.opco, c.process_date, count(*) AS customers,
         count(*) FILTER (WHERE f.has_food IS NULL) AS empty_without,
         count(*) FILTER (WHERE NOT coalesce(f.has_food, false)) AS empty_with
  FROM cust c LEFT JOIN flags f ON f.opco = c.opco AND f.process_date = c.process_date AND f.customer_hash = c.customer_hash
  GROUP BY c.opco, c.process_date
), lc AS (
  SELECT opco, process_date, count(*) AS lines_all, count(*) FILTER (WHERE is_food) AS lines_food FROM lines GROUP BY ALL
)
SELECT p.opco, p.process_date, coalesce(lc.lines_all, 0) AS lines_all, coalesce(lc.lines_food, 0) AS lines_food,
       p.customers, p.empty_without, p.empty_with
FROM per p LEFT JOIN lc ON lc.opco = p.opco AND lc.process_date = p.process_date
