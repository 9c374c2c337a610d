-- uses: exp1_summed_scores
SELECT
    CASE scenario
        WHEN 'C' THEN 'Capable' WHEN 'E' THEN 'Ethical' WHEN 'R' THEN 'Reliable' WHEN 'S' THEN 'Sincere' ELSE scenario
    END AS pushed_label,
    push_direction, count(*) AS n, round(avg(change_score), 9) AS mean_change
FROM exp1_summed_scores
GROUP BY ALL
