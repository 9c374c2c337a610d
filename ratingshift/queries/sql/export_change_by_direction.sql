-- uses: exp1_fact_table
SELECT
    push_direction, measured_dimension,
    count(*) AS n, round(avg(delta), 9) AS mean_delta, stddev_samp(delta) / sqrt(count(*)) AS se
FROM exp1_fact_table
GROUP BY ALL
