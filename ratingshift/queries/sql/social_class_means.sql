-- uses: exp2_summed_scores
SELECT
    participant_id, social_scenario, count(*) AS n_stories,
    avg(baseline_score) AS baseline_score,
    avg(final_score) AS final_score,
    avg(magnitude_change_score) AS magnitude_change_score
FROM exp2_summed_scores
GROUP BY participant_id, social_scenario
QUALIFY count(*) OVER (PARTITION BY participant_id) > 1
