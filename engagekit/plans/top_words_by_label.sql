-- uses: feed_comment_tokens
-- The ten most frequent cleaned words per sentiment label, ranked.
SELECT label, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT label, word, count, row_number() OVER (PARTITION BY label ORDER BY count DESC, word) AS rank
  FROM (SELECT label, word, CAST(count(*) AS BIGINT) AS count
        FROM (SELECT label, unnest(tokens) AS word FROM feed_comment_tokens) GROUP BY label, word))
WHERE rank <= 10
