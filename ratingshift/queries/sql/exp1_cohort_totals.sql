-- Experiment 1's story totals, once in each cohort that they belong to.
-- uses: exp1_summed_scores
SELECT 'all' AS cohort, * FROM exp1_summed_scores
UNION ALL
SELECT 'original', * FROM exp1_summed_scores WHERE original_sample = 'YES'
