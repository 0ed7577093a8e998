-- uses: csv_records
SELECT response_id,
    nullif(fields[1], '') AS latitude,
    nullif(fields[2], '') AS longitude,
    nullif(fields[3], '') AS bright_ti4,
    nullif(fields[4], '') AS scan,
    nullif(fields[5], '') AS track,
    nullif(fields[6], '') AS acq_date,
    nullif(fields[7], '') AS acq_time,
    nullif(fields[8], '') AS satellite,
    nullif(fields[9], '') AS instrument,
    nullif(fields[10], '') AS confidence,
    nullif(fields[11], '') AS version,
    nullif(fields[12], '') AS bright_ti5,
    nullif(fields[13], '') AS frp,
    nullif(fields[14], '') AS daynight
FROM csv_records
WHERE record_no > 1
