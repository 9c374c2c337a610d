-- uses: block_means
SELECT
    response_id, block, phase, scenario, scenario_num,
    max(score) FILTER (subscale = 'reliable') AS reliable_score,
    max(score) FILTER (subscale = 'capable') AS capable_score,
    max(score) FILTER (subscale = 'ethical') AS ethical_score,
    max(score) FILTER (subscale = 'sincere') AS sincere_score
FROM block_means
WHERE source = 'exp1_export'
GROUP BY ALL
