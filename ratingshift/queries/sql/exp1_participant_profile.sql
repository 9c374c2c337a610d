-- uses: exp1_cohort_totals, exp1_cohort_changes
SELECT
    cohort, participant_id, pas_sum, experience_rate, knowledgeable,
    count(*) AS n_stories, round(avg(COLUMNS('.*_score$')), 9) AS "\0"
FROM exp1_cohort_totals
JOIN (SELECT DISTINCT cohort, participant_id, pas_sum, experience_rate, knowledgeable FROM exp1_cohort_changes)
    USING (cohort, participant_id)
GROUP BY ALL
