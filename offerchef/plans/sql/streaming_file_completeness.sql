-- streaming file completeness: reference result over the input tables.
WITH landed AS (SELECT source_file, count(*) AS n, max(loaded_at) AS last FROM offer_file_lines GROUP BY source_file)
SELECT coalesce(m.source_file, l.source_file) AS source_file, m.n_lines AS expected_lines,
       coalesce(l.n, 0) AS landed_lines, coalesce(m.n_lines = coalesce(l.n, 0), false) AS complete,
       CASE WHEN m.n_lines = l.n THEN l.last END AS completed_at
FROM offer_file_manifest m FULL JOIN landed l ON m.source_file = l.source_file
