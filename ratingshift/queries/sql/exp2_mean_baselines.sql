-- Each participant's mean baseline total, once for every agent that they rated.
-- uses: exp2_summed_scores
SELECT DISTINCT participant_id, agent, avg(baseline_score) OVER (PARTITION BY participant_id) AS baseline_score
FROM exp2_summed_scores
