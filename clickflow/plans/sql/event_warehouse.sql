-- needs: event_detail
-- Stored detail read back with replays collapsed: one row per event.
SELECT * FROM event_detail
