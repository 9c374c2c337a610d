-- uses: export_responses, exp2_long_items, exp2_presentation_order
WITH answers AS (
    SELECT wave, response_id, count(scenario_num) AS baseline, count(*) - count(scenario_num) AS push
    FROM exp2_long_items
    GROUP BY ALL
),
shown AS (
    SELECT wave, response_id, string_agg(scenario, '' ORDER BY position) FILTER (position IS NOT NULL) AS letters
    FROM exp2_presentation_order
    GROUP BY ALL
)
SELECT
    wave, response_id, participant_id, site_id, agent, push_direction, experience, knowledge, base_attn, push_attn,
    coalesce(baseline, 0)::INT AS baseline_answers,
    coalesce(push, 0)::INT AS push_answers,
    coalesce(letters, '') AS shown_order
FROM export_responses
JOIN shown USING (wave, response_id)
LEFT JOIN answers USING (wave, response_id)
WHERE removed_as IS NULL
