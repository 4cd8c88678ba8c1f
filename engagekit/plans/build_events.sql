-- uses: landing_events
-- Landed items in the bronze envelope.
SELECT fetch_id, item_kind, position, event_id, platform, username, entity_type FROM landing_events
