-- latest recipe per customer: reference result over the input tables.
SELECT opco, customer_hash,
       arg_max(process_date, (process_date, generated_at, attempt, recipe)) AS process_date,
       arg_max(recipe, (process_date, generated_at, attempt, recipe)) AS recipe,
       arg_max(generated_at, (process_date, generated_at, attempt, recipe)) AS generated_at
FROM recipe_replies WHERE finish_reason = 'stop' AND recipe IS NOT NULL AND recipe <> '' GROUP BY opco, customer_hash
