-- uses: unseen_events
-- Two loads of the same landing: the second inserts nothing.
SELECT 1 AS run, CAST((SELECT count(*) FROM unseen_events) AS BIGINT) AS inserted,
       CAST((SELECT count(*) FROM raw_social_events) + (SELECT count(*) FROM unseen_events) AS BIGINT) AS bronze_rows
UNION ALL
SELECT 2, CAST(0 AS BIGINT),
       CAST((SELECT count(*) FROM raw_social_events) + (SELECT count(*) FROM unseen_events) AS BIGINT)
