-- uses: latest_comment_versions
-- Share of comments with a word that carries sentiment, per platform and language.
WITH kept AS (
  SELECT comment_key, platform, comment_text,
         CASE WHEN platform = 'tiktok' THEN json_extract_string(raw_payload, '$.comment_language') END AS stated
  FROM latest_comment_versions WHERE trim(comment_text, ' ') <> ''),
words AS (
  SELECT comment_key, unnest(regexp_split_to_array(replace(replace(lower(comment_text), '''', ''), '’', ''),
                                                   '[^\p{L}\p{N}]+')) AS word FROM kept),
covered AS (
  SELECT DISTINCT comment_key FROM words JOIN sentiment_lexicon USING (word) WHERE valence <> 0)
SELECT platform, CASE WHEN trim(stated, ' ') <> '' THEN stated ELSE 'unknown' END AS language, count(*) AS comments,
       count(covered.comment_key) AS covered_comments, count(covered.comment_key) / count(*) AS coverage
FROM kept LEFT JOIN covered USING (comment_key) GROUP BY ALL
