-- The cells of experiment 1's finished responses.
-- uses: export_cells, export_responses
SELECT export_cells.*
FROM export_cells
JOIN export_responses USING (source, response_id)
WHERE source = 'exp1_export' AND removed_as IS NULL
