-- uses: fct_social_comments
-- Cleaned word tokens of every comment: URLs, mentions, hashtags, emoji and
-- punctuation blanked, lower-cased (İ becomes i + U+0307 as in full Unicode case
-- mapping), split on white space, short and stop words dropped.
WITH stops AS (SELECT list(lower(word)) AS words FROM stop_words),
cleaned AS (
  SELECT comment_key,
         regexp_split_to_array(lower(replace(
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(comment_text, ''),
             'https?://[^\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+|www\.[^\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+', ' ', 'g'),
             '@[\p{L}\p{N}_]+', ' ', 'g'),
             '#[\p{L}\p{N}_]+', ' ', 'g'),
             '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1FAFF}]+', ' ', 'g'),
             '[^\p{L}\p{N}_\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]', ' ', 'g'),
           'İ', 'i' || chr(775))),
           '[\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+') AS raw
  FROM fct_social_comments)
SELECT comment_key, list_filter(raw, lambda t: length(t) > 2 AND NOT list_contains(stops.words, t)) AS tokens
FROM cleaned, stops
