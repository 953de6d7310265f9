-- recipe search: BM25 scores of the distinct recipes for one search text per market.
WITH history AS (
  SELECT opco, process_date, customer_hash, arg_max(recipe, (generated_at, attempt, recipe)) AS recipe
  FROM recipe_replies WHERE finish_reason = 'stop' AND recipe <> '' GROUP BY ALL
), texts AS (
  SELECT DISTINCT opco, recipe FROM history
), docs AS (
  SELECT opco, recipe, regexp_extract_all(translate(lower(recipe), 'ς', 'σ'), '[\p{L}\p{M}\p{Nd}]+') AS words FROM texts
), sizes AS (
  SELECT opco, count(*) AS n_docs, avg(len(words)) AS mean_words FROM docs GROUP BY opco
), asked AS (
  SELECT 'RS' AS opco, unnest(['pasulj', 'paprika', 'luk']) AS word UNION ALL SELECT 'GR', unnest(['φασόλια', 'πιπεριέσ', 'κρεμμύδι'])
), found AS (
  SELECT d.opco, d.recipe, a.word, len(list_filter(d.words, lambda w : w = a.word)) AS f, len(d.words) AS l
  FROM docs d JOIN asked a ON a.opco = d.opco WHERE list_contains(d.words, a.word)
), held AS (
  SELECT opco, word, count(*) AS n FROM found GROUP BY ALL
), scored AS (
  SELECT f.opco, f.recipe, round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean_words)), 6) AS score
  FROM found f JOIN held h ON h.opco = f.opco AND h.word = f.word JOIN sizes s ON s.opco = f.opco GROUP BY ALL
)
SELECT opco, rank, recipe, score FROM (
  SELECT *, row_number() OVER (PARTITION BY opco ORDER BY score DESC, recipe) AS rank FROM scored
) WHERE rank <= 10
