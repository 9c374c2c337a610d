-- uses: exp1_clean_export, exp1_subscale_scores, exp1_presentation_order
WITH changes AS (
    SELECT
        response_id, scenario, base.scenario_num,
        base.reliable_score, base.capable_score, base.ethical_score, base.sincere_score,
        pushed.reliable_score AS push_reliable_score, pushed.capable_score AS push_capable_score,
        pushed.ethical_score AS push_ethical_score, pushed.sincere_score AS push_sincere_score,
        unnest(['R', 'C', 'E', 'S']) AS measured_dimension,
        unnest([
            pushed.reliable_score - base.reliable_score, pushed.capable_score - base.capable_score,
            pushed.ethical_score - base.ethical_score, pushed.sincere_score - base.sincere_score
        ]) AS delta
    FROM exp1_subscale_scores AS base
    JOIN exp1_subscale_scores AS pushed USING (response_id, scenario)
    WHERE base.phase = 'baseline' AND pushed.phase = 'push'
)
SELECT
    participant_id, site_id, replace(scenario, 'B', 'S') AS scenario, scenario_num,
    reliable_score, capable_score, ethical_score, sincere_score,
    push_reliable_score, push_capable_score, push_ethical_score, push_sincere_score,
    push_direction, 'delta_' || measured_dimension AS delta_name, delta, measured_dimension,
    replace(scenario, 'B', 'S') AS pushed_dimension, abs(delta) AS change_magnitude, scenario_order,
    pas_sum, knowledgeable, experience_rate, original_sample
FROM changes
JOIN exp1_presentation_order USING (response_id, scenario)
JOIN (FROM exp1_clean_export QUALIFY count(participant_id) OVER (PARTITION BY participant_id) = 1) USING (response_id)
