-- The event families the jobs use.
SELECT id, event_type,
       CASE WHEN event_type = 'appLaunch' THEN 'launch' WHEN event_type = 'liveReward' THEN 'reward'
            WHEN event_type IN ('liveEnter', 'liveLeave') THEN 'room' ELSE 'product' END AS family
FROM events
WHERE event_type IN ('appLaunch', 'liveReward', 'liveEnter', 'liveLeave') OR starts_with(event_type, 'product')
