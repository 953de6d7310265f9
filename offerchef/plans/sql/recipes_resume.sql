-- recipes resume: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  WHERE o.opco = 'RS' AND o.process_date = DATE '2024-05-08'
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
),
texts AS (
  SELECT b.*, CAST(len(b.items) AS INTEGER) AS n_items,
         '[' || array_to_string(list_transform(b.items, lambda x: CASE WHEN x IS NULL THEN 'None' WHEN contains(x, '''') AND NOT contains(x, '"') THEN '"' || replace(replace(replace(replace(x, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t') || '"' ELSE '''' || replace(replace(replace(replace(replace(x, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'), '''', '\''') || '''' END), ', ') || ']' AS items_text
  FROM baskets b
), prompts AS (
  SELECT t.*, mp.system_text AS system_message,
         replace(replace(mp.user_template, '{n_extra}', CAST(mp.n_extra AS VARCHAR)), '{items}', t.items_text)
           AS user_message
  FROM texts t JOIN market_profiles mp ON mp.opco = t.opco
),
best AS (
  SELECT customer_hash, arg_max(recipe, (generated_at, attempt, recipe)) AS recipe, max(generated_at) AS generated_at
  FROM recipe_replies WHERE opco = 'RS' AND process_date = DATE '2024-05-08' AND finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> ''
  GROUP BY customer_hash
)
SELECT p.customer_hash, coalesce(b.recipe, 'stub:' || md5(p.system_message || chr(10) || p.user_message)) AS recipe,
       b.recipe IS NOT NULL AS reused, coalesce(b.generated_at, TIMESTAMPTZ '2024-05-14 00:00:00+00') AS "timestamp"
FROM prompts p LEFT JOIN best b ON b.customer_hash IS NOT DISTINCT FROM p.customer_hash
