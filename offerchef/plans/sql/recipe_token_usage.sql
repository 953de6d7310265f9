-- recipe token usage: reference result over the input tables.
SELECT opco, process_date, count(*) AS n_calls, count(*) FILTER (WHERE finish_reason IS NULL) AS failed,
       coalesce(sum(prompt_tokens), 0) AS prompt_tokens, coalesce(sum(completion_tokens), 0) AS completion_tokens
FROM (SELECT DISTINCT * FROM recipe_replies) GROUP BY opco, process_date
