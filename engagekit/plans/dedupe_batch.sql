-- uses: landing_events
-- First occurrence of each event id in input order.
SELECT event_id, fetch_id, item_kind, position FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY landed_at, fetch_id,
                               CASE item_kind WHEN 'user' THEN 0 WHEN 'post' THEN 1 ELSE 2 END, position) AS rn
  FROM landing_events)
WHERE rn = 1
