-- duplicate dimension keys: reference result over the input tables.
SELECT 'articles' AS source, opco, ltrim(article_number, '0') AS stripped, count(*) AS n_rows,
       count(DISTINCT article_ft) + max(CASE WHEN article_ft IS NULL THEN 1 ELSE 0 END) AS n_values
FROM articles WHERE article_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
UNION ALL
SELECT 'article_hierarchy', opco, ltrim(article_number, '0'), count(*),
       count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END)
FROM article_hierarchy WHERE article_number IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
