-- uses: judged_areas
SELECT response_id, reason, row_count,
    if(reason = 'row_width', ragged_row, NULL) AS bad_row,
    if(reason = 'row_width', ragged_width, NULL)::INT AS bad_field_count
FROM judged_areas
WHERE answered
