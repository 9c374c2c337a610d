-- uses: species_comparison_table
SELECT
    cohort, grouped_by,
    if(grouped_by <> 'dimension', species, NULL) AS species,
    if(grouped_by <> 'species', dimension, NULL) AS dimension,
    count(*) AS n, avg(score) AS mean_score, stddev_samp(score) AS sd_score
FROM (SELECT *, unnest(['species', 'dimension', 'both']) AS grouped_by FROM species_comparison_table)
GROUP BY ALL
