-- uses: landing_events
-- Deduplicated landed events that bronze does not hold yet.
SELECT event_id, platform, entity_type FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, fetch_id,
                               CASE item_kind WHEN 'user' THEN 0 WHEN 'post' THEN 1 ELSE 2 END, position) AS rn
  FROM landing_events)
WHERE rn = 1 AND event_id NOT IN (SELECT event_id FROM raw_social_events WHERE event_id IS NOT NULL)
