-- uses: export_cells, export_responses, merge_waves, flow_meanings
WITH order_strings AS (
    SELECT wave, response_id, column_name, cell, unnest([1, 2, 3, 4, 5]) AS place
    FROM export_cells
    JOIN export_responses USING (source, response_id)
    SEMI JOIN merge_waves USING (wave, response_id)
    WHERE column_name IN ('fl_419_do', 'fl_745_do')
),
places AS (
    SELECT wave, response_id, place, coalesce(
        max(flow_key) FILTER (column_name = 'fl_745_do'), max(flow_key) FILTER (column_name = 'fl_419_do')
    ) AS shown
    FROM order_strings
    LEFT JOIN flow_meanings ON experiment = 2 AND flow_id = string_split(cell, '|')[place]
    GROUP BY ALL
)
SELECT
    wave, response_id, scenario,
    min(place) FILTER (shown = scenario) AS position,
    ['first', 'second', 'third', 'fourth', 'fifth'][position] AS scenario_order
FROM (SELECT *, unnest(['B', 'R', 'E', 'T', 'C']) AS scenario FROM places)
GROUP BY wave, response_id, scenario
