-- uses: exp1_finished_cells, flow_meanings
WITH pieces AS (
    SELECT response_id, column_name, place, string_split(cell, '|')[place] AS piece
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS place FROM exp1_finished_cells WHERE column_name LIKE 'fl_4%')
),
decoded AS (
    SELECT response_id, column_name, place, nullif(if(flow_id IS NULL, piece, flow_key), '-1') AS shown
    FROM pieces
    LEFT JOIN flow_meanings ON experiment = 1 AND flow_id = piece
),
places AS (
    SELECT response_id, place, coalesce(
        max(shown) FILTER (column_name = 'fl_426_do'), max(shown) FILTER (column_name = 'fl_419_do')
    ) AS shown
    FROM decoded
    GROUP BY ALL
)
SELECT
    response_id, scenario,
    min(place) FILTER (shown = scenario) AS position,
    ['first', 'second', 'third', 'fourth'][position] AS scenario_order
FROM (SELECT *, unnest(['B', 'R', 'E', 'C']) AS scenario FROM places)
GROUP BY response_id, scenario
