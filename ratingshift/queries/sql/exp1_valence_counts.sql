-- uses: exp1_cohort_changes
SELECT cohort, push_direction, if(total > 0, 'positive', 'negative') AS valence, count(*) AS n
FROM (
    SELECT DISTINCT
        cohort, participant_id, scenario_num, push_direction,
        round(sum(delta) OVER (PARTITION BY cohort, participant_id, scenario_num), 9) AS total
    FROM exp1_cohort_changes
)
GROUP BY ALL
