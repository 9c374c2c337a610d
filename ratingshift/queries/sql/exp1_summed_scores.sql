SELECT DISTINCT
    participant_id, scenario, scenario_num,
    CASE scenario_num WHEN 3 THEN 1 WHEN 4 THEN 2 ELSE scenario_num END AS social_scenario,
    push_direction, original_sample, scenario_order,
    reliable_score + ethical_score + capable_score + sincere_score AS baseline_score,
    push_reliable_score + push_ethical_score + push_capable_score + push_sincere_score AS final_score,
    final_score - baseline_score AS change_score,
    abs(change_score) AS magnitude_change_score
FROM exp1_archive
WHERE participant_id IS NOT NULL
