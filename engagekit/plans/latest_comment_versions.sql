-- uses: comment_versions
-- Latest version per comment key, ties to the smallest payload.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_key ORDER BY ingested_at DESC, raw_payload) AS rn
  FROM comment_versions)
WHERE rn = 1
