SELECT push_direction, if(total > 0, 'positive', 'negative') AS valence, count(*) AS n
FROM (
    SELECT DISTINCT
        participant_id, scenario_num, push_direction,
        round(sum(delta) OVER (PARTITION BY participant_id, scenario_num), 9) AS total
    FROM exp2_archive
    WHERE participant_id IS NOT NULL
)
GROUP BY ALL
