-- uses: judged_detections
SELECT data_id, lat, lon, detected_at,
    upper(trim(b.satellite, ' ')) AS satellite,
    nullif(trim(b.instrument, ' '), '') AS instrument,
    lower(trim(b.confidence, ' ')) AS confidence,
    nullif(trim(b.version, ' '), '') AS version,
    upper(nullif(trim(b.daynight, ' '), '')) AS daynight,
    nullif(try_cast(regexp_extract(b.bright_ti4, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), 'inf') AS bright_ti4,
    nullif(try_cast(regexp_extract(b.bright_ti5, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), 'inf') AS bright_ti5,
    nullif(try_cast(regexp_extract(b.scan, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), 'inf') AS scan,
    nullif(try_cast(regexp_extract(b.track, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE), 'inf') AS track,
    nullif(power, 'inf') AS frp,
    least(floor(lat)::BIGINT + 90, 179) * 360 + (floor(lon)::BIGINT + 180) % 360 AS cell,
    _batch_id, _source_file, _ingested_at,
    min(_batch_date) OVER (PARTITION BY data_id, lat, lon, detected_at) AS first_batch_date
FROM judged_detections b
WHERE faults = ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY data_id, lat, lon, detected_at
    ORDER BY _ingested_at DESC, b.latitude DESC, b.longitude DESC, b.bright_ti4 DESC, b.scan DESC, b.track DESC,
    b.acq_date DESC, b.acq_time DESC, b.satellite DESC, b.instrument DESC, b.confidence DESC, b.version DESC,
    b.bright_ti5 DESC, b.frp DESC, b.daynight DESC, _batch_id DESC, _source_file DESC)
