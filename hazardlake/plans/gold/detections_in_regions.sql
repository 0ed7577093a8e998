-- uses: clean_detections, region_boxes
SELECT d.*, region_id, if(region_id IS NULL, 'unassigned', region_name) AS region_name
FROM clean_detections d LEFT JOIN region_boxes ON lat >= south AND lat < north AND lon >= west AND lon < east
