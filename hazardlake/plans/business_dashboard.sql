-- uses: quake_vessel_exposure, buoy_anomalies, gauge_flood_status, fire_activity, disaster_corroboration
SELECT 'recent_significant_quakes' AS tile, count(*) AS figure FROM quake_vessel_exposure WHERE is_recent
UNION ALL SELECT 'gauges_in_flood', count(*) FROM gauge_flood_status WHERE flood_status = 'above'
UNION ALL SELECT 'regions_with_active_fire', count(DISTINCT region_id) FROM fire_activity WHERE is_active
UNION ALL SELECT 'serious_active_disasters', count(*) FROM disaster_corroboration
UNION ALL SELECT 'recently_anomalous_buoys', count(DISTINCT station_id) FROM buoy_anomalies
WHERE observed_at > TIMESTAMPTZ '2024-03-08 00:00:00+00' AND observed_at <= TIMESTAMPTZ '2024-03-11 00:00:00+00'
