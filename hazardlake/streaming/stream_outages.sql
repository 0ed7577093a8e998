SELECT source_system, lag(arrived_at) OVER (PARTITION BY source_system ORDER BY arrived_at) AS silent_from,
    arrived_at AS resumed_at, (epoch_us(resumed_at) - epoch_us(silent_from)) / 1e6 AS silence_s
FROM stream_messages
WHERE source_system IN ('vessel_positions', 'earthquakes', 'water_gauges', 'ocean_buoys', 'disaster_alerts')
QUALIFY silence_s > 15 * 60
