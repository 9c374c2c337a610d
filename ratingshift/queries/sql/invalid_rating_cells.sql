-- uses: export_cells, rating_headers
SELECT
    source, response_id, column_name, cell,
    CASE WHEN number IS NULL THEN 'not_a_number' WHEN number BETWEEN 0 AND 7 THEN 'fraction' ELSE 'out_of_range' END
        AS problem
FROM export_cells
JOIN rating_headers USING (column_name)
WHERE recorded_at IS NOT NULL AND answer IS NOT NULL AND (number IS NULL OR number NOT IN (0, 1, 2, 3, 4, 5, 6, 7))
