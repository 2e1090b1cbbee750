SELECT DISTINCT actor_id
FROM flat_events
WHERE actor_id IS NOT NULL AND ends_with(actor_login, '[bot]')
