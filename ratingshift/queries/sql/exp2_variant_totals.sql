-- Experiment 2's story totals without the transparent subscale at baseline, as written, and with it.
SELECT DISTINCT
    variant, participant_id, site_id, scenario, scenario_num,
    CASE WHEN scenario_num IN (3, 5) THEN 1 WHEN scenario_num = 4 THEN 2 ELSE scenario_num END AS social_scenario,
    agent, push_direction, scenario_order,
    reliable_score + ethical_score + competent_score + benevolent_score
        + if(variant = 'corrected', transparent_score, 0) AS baseline_score,
    push_reliable_score + push_ethical_score + push_competent_score + push_benevolent_score + push_transparent_score
        AS final_score,
    final_score - baseline_score AS change_score,
    abs(change_score) AS magnitude_change_score
FROM (SELECT *, unnest(['as_written', 'corrected']) AS variant FROM exp2_archive)
WHERE participant_id IS NOT NULL
