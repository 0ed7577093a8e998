SELECT *,
    try_cast(regexp_extract(latitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) + 0 AS lat,
    try_cast(regexp_extract(longitude, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) + 0 AS lon,
    try_cast(regexp_extract(frp, '^ *(-?[0-9]+([.][0-9]+)?) *$', 1) AS DOUBLE) AS power,
    try_cast(regexp_extract(trim(acq_date, ' '), '^0000|^([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS acq_day,
    try_cast(regexp_extract(acq_time, '^ *([0-9]{1,4}) *$', 1) AS INT) AS clock,
    if(clock < 2400 AND clock % 100 < 60,
        timezone('UTC', acq_day + to_minutes(clock // 100 * 60 + clock % 100)), NULL) AS detected_at,
    concat_ws(',',
        if(lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180, NULL, 'bad_location'),
        if(detected_at IS NULL, 'bad_time', NULL),
        if(upper(trim(satellite, ' ')) IN ('N', 'N20', 'N21'), NULL, 'bad_satellite'),
        if(lower(trim(confidence, ' ')) IN ('l', 'n', 'h'), NULL, 'bad_confidence'),
        if(power < 0, 'negative_power', NULL)) AS faults
FROM fire_bronze
