-- uses: exp1_cohort_totals
SELECT
    cohort, push_direction,
    count(*) AS n, round(avg(change_score), 9) AS mean_change, stddev_samp(change_score) AS sd_change
FROM exp1_cohort_totals
GROUP BY ALL
