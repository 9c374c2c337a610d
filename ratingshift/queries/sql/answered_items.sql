-- The answered ratings of all responses that pass screening.
-- uses: export_cells, export_responses, rating_headers, story_checks
SELECT source, wave, response_id, rating_headers.*, rating, NOT coalesce(passed, true) AS masked
FROM export_cells
JOIN export_responses USING (source, response_id)
JOIN rating_headers USING (column_name)
LEFT JOIN story_checks USING (source, response_id, scenario_num)
WHERE removed_as IS NULL AND rating IS NOT NULL
