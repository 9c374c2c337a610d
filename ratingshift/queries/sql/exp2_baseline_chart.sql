WITH scores AS (
    SELECT
        replace(subscale, '_score', '') AS dimension, agent, score,
        row_number() OVER (PARTITION BY subscale, agent, participant_id, scenario, scenario_num, score) = 1 AS once
    FROM exp2_archive
    UNPIVOT (
        score FOR subscale IN (reliable_score, competent_score, ethical_score, transparent_score, benevolent_score)
    )
)
SELECT
    dimension, agent,
    CASE agent WHEN 'robot' THEN 1 WHEN 'dog' THEN 2 WHEN 'person' THEN 3 END AS agent_position,
    count(*) AS n, avg(score) AS mean_score, stddev_samp(score) / sqrt(n) AS se,
    mean_score - se AS bar_low, mean_score + se AS bar_high,
    stddev_samp(score) FILTER (once) / sqrt(count(*) FILTER (once)) AS se_once
FROM scores
GROUP BY dimension, agent
