-- material status: reference result over the input tables.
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
status AS (
  SELECT h.opco, h.k AS material_number, true AS has_hierarchy, bool_or(h.is_food) AS has_food
  FROM hier h GROUP BY h.opco, h.k
), linecount AS (
  SELECT h.opco, h.k AS material_number, count(*) AS lines_per_offer
  FROM hier h JOIN names n ON n.opco = h.opco AND n.k = h.k JOIN market_profiles mp ON mp.opco = h.opco
  WHERE h.is_food OR NOT mp.food_filter GROUP BY h.opco, h.k
)
SELECT s.opco, s.material_number, s.has_hierarchy, s.has_food, coalesce(lc.lines_per_offer, 0) AS lines_per_offer
FROM status s LEFT JOIN linecount lc ON lc.opco = s.opco AND lc.material_number = s.material_number
