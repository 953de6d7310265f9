-- recipe script check: reference result over the input tables.
WITH hist AS (
  SELECT opco, process_date, customer_hash,
         arg_max(recipe, (generated_at, attempt, recipe)) AS recipe,
         arg_max(generated_at, (generated_at, attempt, recipe)) AS generated_at
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '' GROUP BY opco, process_date, customer_hash
),
s AS (
  SELECT *, CAST(length(regexp_replace(recipe, '[^\p{L}]', '', 'g')) AS INTEGER) AS letters,
         CAST(length(regexp_replace(regexp_replace(recipe, '[^\p{L}]', '', 'g'), '[^\x{0370}-\x{03FF}\x{1F00}-\x{1FFF}]', '', 'g')) AS INTEGER) AS greek
  FROM hist
)
SELECT opco, process_date, customer_hash, letters, greek,
       letters = 0 OR (opco = 'GR' AND greek * 2 < letters) OR (opco = 'RS' AND greek * 2 > letters) AS wrong_script
FROM s
