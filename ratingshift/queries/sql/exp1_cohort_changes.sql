-- The rows of experiment 1's archive that have a participant, once in each cohort that they belong to.
SELECT 'all' AS cohort, * FROM exp1_archive WHERE participant_id IS NOT NULL
UNION ALL
SELECT 'original', * FROM exp1_archive WHERE participant_id IS NOT NULL AND original_sample = 'YES'
