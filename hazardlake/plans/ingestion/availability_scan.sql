-- uses: judged_windows
SELECT response_id, data_id, reason, min_date, max_date FROM judged_windows
