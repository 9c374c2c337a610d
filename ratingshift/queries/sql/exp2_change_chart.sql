SELECT
    push_direction, measured_dimension, agent,
    CASE measured_dimension
        WHEN 'B' THEN 'Benevolent' WHEN 'C' THEN 'Competent' WHEN 'E' THEN 'Ethical'
        WHEN 'R' THEN 'Reliable' WHEN 'T' THEN 'Transparent' ELSE measured_dimension
    END AS dimension_label,
    CASE agent WHEN 'robot' THEN 1 WHEN 'dog' THEN 2 WHEN 'person' THEN 3 END AS agent_position,
    count(*) AS n, round(avg(delta), 9) AS mean_delta, stddev_samp(delta) / sqrt(n) AS se,
    round(avg(delta) - se, 9) AS bar_low, round(avg(delta) + se, 9) AS bar_high
FROM exp2_archive
WHERE push_direction IN ('UP', 'DOWN')
GROUP BY push_direction, measured_dimension, agent
