-- uses: exp2_mean_baselines, exp2_summed_scores
WITH observations (summary, level, amount) AS (
    SELECT 'baseline_by_agent', agent, baseline_score FROM exp2_mean_baselines
    UNION ALL
    SELECT 'change_by_direction', push_direction, change_score FROM exp2_summed_scores
    UNION ALL
    SELECT 'magnitude_by_agent', agent, change_magnitude FROM exp2_archive
    UNION ALL
    SELECT 'magnitude_by_direction', push_direction, change_magnitude FROM exp2_archive
)
SELECT summary, level, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS sd
FROM observations
GROUP BY ALL
