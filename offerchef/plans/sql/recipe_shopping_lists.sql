-- recipe shopping lists: reference result over the input tables.
WITH hist AS (
  SELECT opco, process_date, customer_hash, arg_max(recipe, (generated_at, attempt, recipe)) AS recipe
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '' GROUP BY opco, process_date, customer_hash
), split AS (
  SELECT *, [l FOR l IN [trim(x, e' \t\r') FOR x IN string_split(recipe, e'\n')] IF l <> ''] AS lines FROM hist
), cards AS (
  SELECT opco, process_date, customer_hash, [trim(substr(l, 3), e' \t') FOR l IN lines[2:] IF substr(l, 1, 2) IN ('- ', '* ', '• ')] AS ingredients FROM split
), wanted AS (
  SELECT opco, process_date, customer_hash, unnest(range(1, len(ingredients) + 1))::INT AS position, unnest(ingredients) AS ingredient FROM cards
), latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), offers AS (
  SELECT DISTINCT o.opco, o.process_date, o.promotion_header_id, trim(a.article_ft, ' ') AS name,
         CASE p.customer_column WHEN 'loyalty_card_hash' THEN o.loyalty_card_hash ELSE o.customer_public_hash END AS customer_hash
  FROM offer_allocations o JOIN latest USING (source_file, loaded_at)
  JOIN market_profiles p ON p.opco = o.opco
  JOIN article_hierarchy h ON h.opco = o.opco AND ltrim(h.article_number, '0') = o.material_number
  JOIN articles a ON a.opco = o.opco AND ltrim(a.article_number, '0') = o.material_number
  WHERE NOT p.food_filter OR EXISTS (SELECT 1 FROM food_departments f WHERE f.opco = h.opco AND f.department = h.department)
)
SELECT w.opco, w.process_date, w.customer_hash, w.position, w.ingredient, count(o.name) > 0 AS on_offer,
       coalesce(list_sort(list(DISTINCT o.promotion_header_id) FILTER (o.promotion_header_id IS NOT NULL)), []) AS promotions
FROM wanted w LEFT JOIN offers o ON o.opco = w.opco AND o.process_date = w.process_date AND o.customer_hash = w.customer_hash
  AND o.name <> '' AND contains(w.ingredient, o.name)
GROUP BY w.opco, w.process_date, w.customer_hash, w.position, w.ingredient
