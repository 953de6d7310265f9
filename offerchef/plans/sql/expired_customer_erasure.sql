-- expired customers: reference result over the input tables.
WITH named AS (
  SELECT o.opco, CASE p.customer_column WHEN 'loyalty_card_hash' THEN o.loyalty_card_hash ELSE o.customer_public_hash END AS customer_hash,
         o.process_date, 1 AS o, 0 AS r, 0 AS l, 0 AS p
  FROM offer_allocations o JOIN market_profiles p ON p.opco = o.opco
  UNION ALL SELECT r.opco, r.customer_hash, NULL, 0, 1, 0, 0 FROM recipe_replies r
  UNION ALL SELECT u.opco, l.customer_hash, NULL, 0, 0, 1, 0 FROM run_replies l JOIN recipe_runs u ON u.run_id = l.run_id
  UNION ALL SELECT m.opco, p.customer_hash, NULL, 0, 0, 0, 1 FROM published_recipes p JOIN market_profiles m ON m.recipe_table = p.recipe_table
), latest AS (
  SELECT opco, max(process_date) AS day FROM offer_allocations WHERE opco IN (SELECT opco FROM market_profiles) GROUP BY opco
)
SELECT n.opco, n.customer_hash, sum(n.o)::BIGINT AS n_offers, sum(n.r)::BIGINT AS n_replies, sum(n.l)::BIGINT AS n_logged, sum(n.p)::BIGINT AS n_published
FROM named n JOIN latest t ON t.opco = n.opco
WHERE n.customer_hash IS NOT NULL
GROUP BY n.opco, n.customer_hash, t.day
HAVING coalesce(max(n.process_date) <= t.day - 14, true)
