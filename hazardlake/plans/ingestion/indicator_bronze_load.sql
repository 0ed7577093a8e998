-- uses: page_records
SELECT p.batch_id,
    count(DISTINCT response_id) FILTER (is_sound) AS pages_written,
    count(DISTINCT response_id) FILTER (answered AND NOT is_sound) AS pages_quarantined,
    count(DISTINCT response_id) FILTER (NOT answered) AS pages_failed,
    count(r.record_no) AS row_count,
    count(DISTINCT r.country_id) AS country_count,
    count(DISTINCT r.series_id) AS indicator_count,
    (min(r.year) FILTER (regexp_full_match(r.year, '[0-9]{4}')))::INT AS min_year,
    (max(r.year) FILTER (regexp_full_match(r.year, '[0-9]{4}')))::INT AS max_year,
    count(r.record_no) - count(r.number_value) AS null_values
FROM judged_pages p LEFT JOIN page_records r USING (response_id)
WHERE p.source_system = 'country_indicators'
GROUP BY p.batch_id
