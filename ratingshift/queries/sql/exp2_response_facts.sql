-- The analysis rows of every kept response of experiment 2, before any is set aside for its participant id.
-- uses: paired_phase_scores, exp2_clean_waves, exp2_presentation_order
SELECT
    wave, response_id, participant_id, site_id, scenario, scenario_num,
    max(baseline) FILTER (measured_dimension = 'R') OVER story AS reliable_score,
    max(baseline) FILTER (measured_dimension = 'C') OVER story AS competent_score,
    max(baseline) FILTER (measured_dimension = 'E') OVER story AS ethical_score,
    max(baseline) FILTER (measured_dimension = 'T') OVER story AS transparent_score,
    max(baseline) FILTER (measured_dimension = 'B') OVER story AS benevolent_score,
    max(push) FILTER (measured_dimension = 'R') OVER story AS push_reliable_score,
    max(push) FILTER (measured_dimension = 'C') OVER story AS push_competent_score,
    max(push) FILTER (measured_dimension = 'E') OVER story AS push_ethical_score,
    max(push) FILTER (measured_dimension = 'T') OVER story AS push_transparent_score,
    max(push) FILTER (measured_dimension = 'B') OVER story AS push_benevolent_score,
    push_direction, 'delta_' || measured_dimension AS delta_name, delta, measured_dimension,
    scenario AS pushed_dimension, change_magnitude, scenario_order, agent, experience, knowledge
FROM paired_phase_scores
JOIN exp2_clean_waves USING (wave, response_id)
JOIN exp2_presentation_order USING (wave, response_id, scenario)
WHERE scenario_num IS NOT NULL
WINDOW story AS (PARTITION BY wave, response_id, scenario, scenario_num)
