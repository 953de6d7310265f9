-- recipe text stats: reference result over the input tables.
WITH hist AS (
  SELECT opco, process_date, customer_hash,
         arg_max(recipe, (generated_at, attempt, recipe)) AS recipe,
         arg_max(generated_at, (generated_at, attempt, recipe)) AS generated_at
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '' GROUP BY opco, process_date, customer_hash
)
SELECT opco, process_date, count(*) AS n_recipes, avg(length(recipe)) AS avg_chars,
       CAST(max(length(recipe)) AS INTEGER) AS max_chars,
       avg(length(recipe) - length(replace(recipe, chr(10), '')) + 1) AS avg_lines
FROM hist GROUP BY opco, process_date
