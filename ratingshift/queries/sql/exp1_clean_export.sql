-- uses: export_responses, exp1_finished_cells, attitude_scale_scores, exp1_long_items, exp1_presentation_order
WITH attention AS (
    SELECT response_id, column_name[:4] AS phase, if(count(number) = 4, nullif(sum(number), -1), NULL) AS total
    FROM exp1_finished_cells
    WHERE contains(column_name, '_attention_')
    GROUP BY ALL
)
SELECT
    response_id, participant_id, site_id,
    CASE start_date[1] WHEN '3' THEN 'YES' WHEN '2' THEN 'NO' END AS original_sample,
    push_direction,
    (SELECT max(pas_sum) FROM attitude_scale_scores WHERE response_id = r.response_id) AS pas_sum,
    knowledge AS knowledgeable,
    experience AS experience_rate,
    (SELECT total FROM attention WHERE response_id = r.response_id AND phase = 'base') AS base_attn,
    (SELECT total FROM attention WHERE response_id = r.response_id AND phase = 'push') AS push_attn,
    (SELECT count(*) FROM exp1_long_items WHERE response_id = r.response_id AND phase = 'baseline' AND NOT masked)::INT
        AS baseline_answers,
    (SELECT count(*) FROM exp1_long_items WHERE response_id = r.response_id AND phase = 'push')::INT AS push_answers,
    coalesce((
        SELECT string_agg(scenario, '' ORDER BY position)
        FROM exp1_presentation_order
        WHERE response_id = r.response_id AND position IS NOT NULL
    ), '') AS shown_order
FROM export_responses AS r
WHERE source = 'exp1_export' AND removed_as IS NULL
