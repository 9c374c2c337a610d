-- uses: species_comparison_table
SELECT
    species, replace(dimension, '_score', '') AS dimension,
    count(*) AS n, avg(score) AS mean_score, stddev_samp(score) / sqrt(n) AS se,
    mean_score - se AS bar_low, mean_score + se AS bar_high
FROM species_comparison_table
WHERE cohort = 'all'
GROUP BY species, dimension
