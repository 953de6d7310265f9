-- article name quality: reference result over the input tables.
SELECT opco, count(*) AS n_rows, count(*) FILTER (WHERE article_ft IS NULL) AS null_names,
       count(*) FILTER (WHERE article_ft IS NOT NULL AND (trim(article_ft, ' ') <> article_ft OR contains(article_ft, '  '))) AS padded,
       count(*) FILTER (WHERE length(article_ft) > 100) AS long_names,
       count(*) FILTER (WHERE contains(article_ft, '''') OR contains(article_ft, '"')) AS quoted
FROM articles GROUP BY opco
