SELECT ['latitude', 'longitude', 'bright_ti4', 'scan', 'track', 'acq_date', 'acq_time', 'satellite',
        'instrument', 'confidence', 'version', 'bright_ti5', 'frp', 'daynight'] AS names
