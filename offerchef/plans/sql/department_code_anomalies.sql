-- department code anomalies: reference result over the input tables.
SELECT opco, article_number, department,
       CASE WHEN department IS NULL THEN 'null' ELSE 'bad_format' END AS issue
FROM article_hierarchy
WHERE department IS NULL OR NOT coalesce(CASE opco
      WHEN 'RS' THEN regexp_full_match(department, 'S(0[1-9]|[1-4][0-9]|50)')
      WHEN 'GR' THEN regexp_full_match(department, 'GS(0[1-9]|[1-4][0-9]|50)') END, false)
