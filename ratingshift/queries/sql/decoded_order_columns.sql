-- uses: export_cells, export_responses, flow_meanings, exp1_presentation_order, exp2_presentation_order
WITH kept AS (
    SELECT source, wave, response_id, if(wave IS NULL, 1, 2) AS study FROM export_responses WHERE removed_as IS NULL
),
pieces AS (
    SELECT
        source, response_id, study, column_name = 'fl_419_do' AS up, place,
        if(place <= 3 + study, string_split(cell, '|')[place], NULL) AS piece
    FROM kept
    JOIN export_cells USING (source, response_id), range(1, 6) AS places (place)
    WHERE column_name IN ('fl_419_do', 'fl_426_do', 'fl_745_do')
),
branches AS (
    SELECT
        source, response_id,
        list(shown ORDER BY place) FILTER (up) AS ups, list(shown ORDER BY place) FILTER (NOT up) AS downs
    FROM (
        SELECT *, if(study = 1, nullif(if(flow_id IS NULL, piece, flow_key), '-1'), flow_key) AS shown
        FROM pieces
        LEFT JOIN flow_meanings ON experiment = study AND flow_id = piece
    )
    GROUP BY ALL
),
words AS (
    SELECT
        source, kept.response_id,
        map(list(scenario ORDER BY scenario), list(scenario_order ORDER BY scenario)) AS word
    FROM kept
    JOIN (FROM exp1_presentation_order UNION ALL BY NAME FROM exp2_presentation_order) AS shown
        ON kept.response_id = shown.response_id AND kept.wave IS NOT DISTINCT FROM shown.wave
    GROUP BY ALL
)
SELECT
    source, response_id,
    ups[1] AS up_1, ups[2] AS up_2, ups[3] AS up_3, ups[4] AS up_4, ups[5] AS up_5,
    downs[1] AS down_1, downs[2] AS down_2, downs[3] AS down_3, downs[4] AS down_4, downs[5] AS down_5,
    word['B'] AS order_b, word['R'] AS order_r, word['E'] AS order_e, word['T'] AS order_t, word['C'] AS order_c
FROM branches
JOIN words USING (source, response_id)
