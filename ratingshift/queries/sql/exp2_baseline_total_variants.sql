-- uses: exp2_variant_totals
SELECT
    variant, agent, push_direction, count(*) AS n,
    round(avg(baseline_score), 9) AS mean_baseline, round(avg(final_score), 9) AS mean_final,
    round(avg(change_score), 9) AS mean_change, round(avg(magnitude_change_score), 9) AS mean_magnitude
FROM exp2_variant_totals
GROUP BY ALL
