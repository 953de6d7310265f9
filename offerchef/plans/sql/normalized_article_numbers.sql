-- normalized article numbers: reference result over the input tables.
SELECT 'articles' AS source, opco, article_number, ltrim(article_number, '0') AS stripped FROM articles
UNION ALL
SELECT 'article_hierarchy', opco, article_number, ltrim(article_number, '0') FROM article_hierarchy
