-- uses: exp1_cohort_changes
WITH respondents (cohort, species, participant_id, reliable_score, ethical_score, capable_score, sincere_score) AS (
    SELECT
        cohort, 'dog', participant_id, avg(reliable_score), avg(ethical_score), avg(capable_score), avg(sincere_score)
    FROM exp1_cohort_changes
    GROUP BY ALL
    UNION ALL
    SELECT unnest(['all', 'original']), 'robot', response_id, mdmt_rel, mdmt_eth, mdmt_comp, mdmt_sinc
    FROM robot_study
)
SELECT *
FROM respondents UNPIVOT (score FOR dimension IN (reliable_score, ethical_score, capable_score, sincere_score))
WHERE NOT isnan(score)
