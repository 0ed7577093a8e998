-- uses: judged_messages, judged_detections
WITH slas(source, sla_hours) AS (
    VALUES ('active_fires', 72), ('vessel_positions', 1), ('earthquakes', 6),
        ('water_gauges', 6), ('ocean_buoys', 6), ('disaster_alerts', 24)
), seen AS (
    SELECT *
    FROM (
        SELECT 'active_fires' AS source, data_id AS entity_id, _ingested_at AS arrived_at, detected_at AS event_time,
            faults
        FROM judged_detections
        UNION ALL SELECT 'vessel_positions', NULL, arrived_at, observed_at, faults FROM judged_positions
        UNION ALL SELECT 'earthquakes', NULL, arrived_at, event_ts, faults FROM judged_quakes
        UNION ALL SELECT 'disaster_alerts', NULL, arrived_at, updated_at, faults FROM judged_updates
        UNION ALL
        SELECT if(station_kind = 'gauge', 'water_gauges', 'ocean_buoys'), station_id, arrived_at, observed_at, faults
        FROM judged_readings
    )
    WHERE faults = '' AND greatest(arrived_at, event_time) <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
), newest AS (
    SELECT source, 'source' AS scope, NULL::TEXT AS entity_id, sla_hours, max(event_time) AS newest_event_time
    FROM slas LEFT JOIN seen USING (source)
    GROUP BY source, sla_hours
    UNION ALL
    SELECT source, 'entity', entity_id, sla_hours, max(event_time)
    FROM slas JOIN seen USING (source)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (epoch_us(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch_us(newest_event_time)) / 3.6e9 AS age_hours,
    coalesce(age_hours <= sla_hours, false) AS is_fresh
FROM newest
