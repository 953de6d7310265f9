-- articles offered together: every set in at least 1 % of a market's customer-days, grown article by article.
WITH RECURSIVE latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT DISTINCT opco, process_date, material_number AS article,
         CASE opco WHEN 'RS' THEN loyalty_card_hash WHEN 'GR' THEN customer_public_hash END AS customer_hash
  FROM offer_allocations JOIN latest USING (source_file, loaded_at)
), numbered AS (
  SELECT opco, article, dense_rank() OVER (ORDER BY opco, process_date, customer_hash) AS customer_day
  FROM keyed WHERE customer_hash IS NOT NULL AND article IS NOT NULL
), totals AS (
  SELECT opco, count(DISTINCT customer_day) AS n FROM numbered GROUP BY opco
), single AS (
  SELECT opco, article, n, list(customer_day) AS days FROM numbered JOIN totals USING (opco)
  GROUP BY opco, article, n HAVING count(*) >= 2 AND count(*) * 100 >= n
), grown AS (
  SELECT opco, [article] AS articles, article AS last, n, days FROM single
  UNION ALL
  SELECT * FROM (
    SELECT g.opco, list_append(g.articles, s.article), s.article, g.n, list_intersect(g.days, s.days) AS days
    FROM grown g JOIN single s ON s.opco = g.opco AND s.article > g.last
  ) WHERE len(days) >= 2 AND len(days) * 100 >= n
)
SELECT opco, articles, len(days) AS n_customer_days, len(days) / n AS share FROM grown WHERE len(articles) > 1
