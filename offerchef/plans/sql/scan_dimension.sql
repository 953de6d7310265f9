-- scan dimension: reference result over the input tables.
SELECT 'articles' AS source, article_number, article_ft AS name, CAST(NULL AS VARCHAR) AS department
FROM articles WHERE opco = 'RS'
UNION ALL
SELECT 'article_hierarchy', article_number, CAST(NULL AS VARCHAR), department FROM article_hierarchy WHERE opco = 'RS'
