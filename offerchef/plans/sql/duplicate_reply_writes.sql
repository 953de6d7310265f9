-- duplicate reply writes: reference result over the input tables.
SELECT opco, process_date, customer_hash, attempt, generated_at, count(*) AS copies
FROM recipe_replies
GROUP BY opco, process_date, customer_hash, attempt, generated_at, finish_reason, recipe, prompt_tokens, completion_tokens
HAVING count(*) >= 2
