-- uses: answered_items
SELECT response_id, column_name, phase, scenario, scenario_num, item::INT AS item, subscale, rating, masked
FROM answered_items
WHERE source = 'exp1_export'
