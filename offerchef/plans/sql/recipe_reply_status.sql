-- recipe reply status: reference result over the input tables.
SELECT opco, process_date, coalesce(finish_reason, 'failed') AS outcome, count(*) AS n_rows,
       count(DISTINCT customer_hash) + max(CASE WHEN customer_hash IS NULL THEN 1 ELSE 0 END) AS n_customers
FROM recipe_replies GROUP BY ALL
