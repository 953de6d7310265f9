-- bind market sources: reference result over the input tables.
WITH latest AS (
  SELECT source_file, max(loaded_at) AS loaded_at FROM offer_allocations GROUP BY source_file
), keyed AS (
  SELECT o.opco, o.process_date, o.source_file, o.loaded_at, o.promotion_header_id,
         CASE o.opco WHEN 'RS' THEN o.loyalty_card_hash WHEN 'GR' THEN o.customer_public_hash END AS customer_hash,
         o.material_number
  FROM offer_allocations o JOIN latest l ON l.source_file = o.source_file AND l.loaded_at = o.loaded_at
  WHERE o.opco = 'RS' AND o.process_date = DATE '2024-05-08'
)
SELECT 'offers' AS source, count(*) AS n_rows FROM keyed
UNION ALL SELECT 'articles', count(*) FROM articles WHERE opco = 'RS'
UNION ALL SELECT 'article_hierarchy', count(*) FROM article_hierarchy WHERE opco = 'RS'
