-- uses: clean_positions, region_boxes
SELECT vessel_id, observed_at, list_sort(list_distinct(list(region_id))) AS region_ids,
    count(region_id)::INT AS region_count
FROM clean_positions LEFT JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
GROUP BY ALL
