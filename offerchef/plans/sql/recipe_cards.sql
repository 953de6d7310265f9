-- recipe cards: reference result over the input tables.
WITH hist AS (
  SELECT opco, process_date, customer_hash, arg_max(recipe, (generated_at, attempt, recipe)) AS recipe
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '' GROUP BY opco, process_date, customer_hash
), split AS (
  SELECT *, [l FOR l IN [trim(x, e' \t\r') FOR x IN string_split(recipe, e'\n')] IF l <> ''] AS lines FROM hist
)
SELECT opco, process_date, customer_hash, lines[1] AS title,
       [trim(substr(l, 3), e' \t') FOR l IN lines[2:] IF substr(l, 1, 2) IN ('- ', '* ', '• ')] AS ingredients,
       [trim(regexp_replace(l, '^[0-9]+[.)] ', ''), e' \t') FOR l IN lines[2:] IF regexp_matches(l, '^[0-9]+[.)] ')] AS steps
FROM split
