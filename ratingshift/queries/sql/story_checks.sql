-- Whether each story of each response passed both its attention checks.
-- uses: export_cells
SELECT source, response_id, right(column_name, 1)::INT AS scenario_num, count(*) FILTER (number = 1) = 2 AS passed
FROM export_cells
WHERE contains(column_name, '_attention_')
GROUP BY ALL
