-- Events delivered to bronze more than once.
SELECT event_id, min(platform) AS platform, min(entity_type) AS entity_type,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT raw_payload) AS BIGINT) AS distinct_payloads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM raw_social_events
GROUP BY event_id
HAVING count(*) > 1
