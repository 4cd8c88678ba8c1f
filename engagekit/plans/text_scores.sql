-- uses: comment_versions
-- Lexicon score of every distinct comment text: valences summed over letter/digit
-- runs, a word right after a negator counted negated, squashed as s / sqrt(s*s + 25).
SELECT x.comment_text,
       CASE WHEN coalesce(s.total, 0) = 0 THEN 0.0
            ELSE s.total / sqrt(s.total * s.total + 25.0) END AS sentiment_score
FROM (SELECT DISTINCT comment_text FROM comment_versions WHERE comment_text IS NOT NULL) x
LEFT JOIN (
  WITH texts AS (SELECT DISTINCT comment_text FROM comment_versions WHERE comment_text IS NOT NULL),
  words AS (
    SELECT comment_text, regexp_split_to_array(replace(replace(lower(comment_text), '''', ''), '’', ''),
                                               '[^\p{L}\p{N}]+') AS ws
    FROM texts),
  tok AS (SELECT comment_text, unnest(ws) AS w, unnest(range(1, len(ws) + 1)) AS i FROM words)
  SELECT t.comment_text,
         sum(coalesce(l.valence, 0) * CASE WHEN coalesce(n.is_negator, false) THEN -1 ELSE 1 END) AS total
  FROM tok t
  LEFT JOIN sentiment_lexicon l ON l.word = t.w
  LEFT JOIN tok p ON p.comment_text = t.comment_text AND p.i = t.i - 1
  LEFT JOIN sentiment_lexicon n ON n.word = p.w
  GROUP BY t.comment_text
) s ON s.comment_text = x.comment_text
