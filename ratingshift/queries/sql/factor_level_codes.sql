SELECT
    factor, level,
    CASE factor
        WHEN 'agent' THEN CASE level WHEN 'robot' THEN 1 WHEN 'dog' THEN 2 WHEN 'person' THEN 3 END
        ELSE row_number() OVER (PARTITION BY factor ORDER BY level)
    END AS code,
    count(*) AS n_rows
FROM exp2_archive
UNPIVOT (level FOR factor IN (participant_id, push_direction, pushed_dimension, measured_dimension, agent))
GROUP BY factor, level
