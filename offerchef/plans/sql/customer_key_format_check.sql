-- customer key format check: reference result over the input tables.
WITH k AS (
  SELECT opco, process_date, CASE opco WHEN 'RS' THEN loyalty_card_hash WHEN 'GR' THEN customer_public_hash END AS key
  FROM offer_allocations
)
SELECT opco, process_date, count(*) AS n_rows, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE key IS NOT NULL AND NOT coalesce(CASE opco
            WHEN 'RS' THEN regexp_full_match(key, '[0-9a-f]{64}')
            WHEN 'GR' THEN regexp_full_match(key, '[0-9A-F]{40}') END, false)) AS bad_keys
FROM k GROUP BY opco, process_date
