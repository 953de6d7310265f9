-- incomplete file alerts: announced files that lacked lines six hours after their first one.
WITH firsts AS (
  SELECT source_file, min(loaded_at) AS first_line_at, min(loaded_at) + INTERVAL 6 HOUR AS alert_at FROM offer_file_lines GROUP BY source_file
)
SELECT f.source_file, first_line_at, alert_at,
       (SELECT count(*) FROM offer_file_lines l WHERE l.source_file = f.source_file AND l.loaded_at <= alert_at) AS landed_lines, m.n_lines AS expected_lines
FROM firsts f JOIN offer_file_manifest m ON m.source_file = f.source_file
WHERE landed_lines < expected_lines AND alert_at < (SELECT max(loaded_at) FROM offer_file_lines)
