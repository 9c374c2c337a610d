-- uses: exp1_finished_cells, flow_meanings
SELECT
    response_id, column_name,
    if(of_name.flow_id IS NULL, column_name, of_name.flow_key) AS decoded_name,
    nullif(if(of_cell.flow_id IS NULL, cell, of_cell.flow_key), '-1') AS decoded_value
FROM exp1_finished_cells
LEFT JOIN flow_meanings AS of_name ON of_name.experiment = 1 AND of_name.flow_id = column_name
LEFT JOIN flow_meanings AS of_cell ON of_cell.experiment = 1 AND of_cell.flow_id = cell
WHERE starts_with(column_name, 'fl_') AND column_name NOT IN ('fl_419_do', 'fl_426_do')
