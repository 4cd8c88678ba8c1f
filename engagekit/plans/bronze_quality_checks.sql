-- Data tests on bronze: ids unique and present, load time present.
SELECT check_name, failing, failing = 0 AS passed FROM (
SELECT 'event_id_unique' AS check_name,
       CAST((SELECT count(*) FROM (SELECT event_id FROM raw_social_events WHERE event_id IS NOT NULL
                                   GROUP BY event_id HAVING count(*) > 1)) AS BIGINT) AS failing
UNION ALL
SELECT 'event_id_not_null', CAST(count(*) AS BIGINT) FROM raw_social_events WHERE event_id IS NULL
UNION ALL
SELECT 'ingested_at_not_null', CAST(count(*) AS BIGINT) FROM raw_social_events WHERE ingested_at IS NULL
)
