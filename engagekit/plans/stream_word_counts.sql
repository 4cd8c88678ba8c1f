-- uses: first_comment_deliveries
-- Word counts over the first delivery of every comment event (cleaning as in comment_tokens).
WITH stops AS (SELECT list(lower(word)) AS words FROM stop_words),
cleaned AS (
  SELECT regexp_split_to_array(lower(replace(
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(comment_text, ''),
             'https?://[^\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+|www\.[^\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+', ' ', 'g'),
             '@[\p{L}\p{N}_]+', ' ', 'g'),
             '#[\p{L}\p{N}_]+', ' ', 'g'),
             '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+', ' ', 'g'),
             '[^\p{L}\p{N}_\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]', ' ', 'g'),
           'İ', 'i' || chr(775))),
           '[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+') AS raw
  FROM first_comment_deliveries),
tokens AS (
  SELECT unnest(list_filter(raw, lambda t: length(t) > 2 AND NOT list_contains(stops.words, t))) AS word
  FROM cleaned, stops)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word
