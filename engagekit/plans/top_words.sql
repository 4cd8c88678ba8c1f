-- uses: word_frequencies
-- The ten most frequent cleaned words, ranked.
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank FROM word_frequencies)
WHERE rank <= 10
