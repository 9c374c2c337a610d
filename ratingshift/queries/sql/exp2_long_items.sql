-- uses: answered_items
SELECT wave, response_id, column_name, phase, scenario, scenario_num, item, subscale, rating
FROM answered_items
WHERE wave IS NOT NULL AND NOT masked
