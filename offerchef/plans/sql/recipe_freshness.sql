-- recipe freshness: offers as known when each stored recipe was made, and after all deliveries.
WITH history AS (
  SELECT opco, process_date, customer_hash, arg_max(generated_at, (generated_at, attempt, recipe)) AS generated_at
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe <> '' GROUP BY ALL
), keyed AS (
  SELECT *, CASE opco WHEN 'RS' THEN loyalty_card_hash WHEN 'GR' THEN customer_public_hash END AS customer_hash
  FROM offer_allocations
), deliveries AS (
  SELECT DISTINCT source_file, loaded_at FROM offer_allocations
), times AS (
  SELECT generated_at, source_file, max(loaded_at) AS loaded_at
  FROM (SELECT DISTINCT generated_at FROM history) JOIN deliveries ON deliveries.loaded_at <= generated_at GROUP BY ALL
), latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM deliveries GROUP BY ALL
), known AS (
  SELECT h.opco, h.process_date, h.customer_hash, k.loaded_at, k.promotion_header_id AS p, k.material_number AS m
  FROM history h JOIN keyed k USING (opco, process_date, customer_hash)
  JOIN times t ON t.generated_at = h.generated_at AND t.source_file = k.source_file AND t.loaded_at = k.loaded_at
), current AS (
  SELECT h.opco, h.process_date, h.customer_hash, k.promotion_header_id AS p, k.material_number AS m
  FROM history h JOIN keyed k USING (opco, process_date, customer_hash) JOIN latest l USING (source_file, loaded_at)
), a AS (
  SELECT opco, process_date, customer_hash, max(loaded_at) AS delivered_at, count(*) AS n, list(concat_ws('|', coalesce(p, '?'), coalesce(m, '?')) ORDER BY p, m) AS offers
  FROM known GROUP BY ALL
), b AS (
  SELECT opco, process_date, customer_hash, count(*) AS n, list(concat_ws('|', coalesce(p, '?'), coalesce(m, '?')) ORDER BY p, m) AS offers
  FROM current GROUP BY ALL
)
SELECT h.opco, h.process_date, h.customer_hash, h.generated_at, a.delivered_at,
       coalesce(a.n, 0) AS lines_then, coalesce(b.n, 0) AS lines_now,
       coalesce(a.offers, []) <> coalesce(b.offers, []) AS outdated
FROM history h
LEFT JOIN a ON a.opco = h.opco AND a.process_date = h.process_date AND a.customer_hash = h.customer_hash
LEFT JOIN b ON b.opco = h.opco AND b.process_date = h.process_date AND b.customer_hash = h.customer_hash
