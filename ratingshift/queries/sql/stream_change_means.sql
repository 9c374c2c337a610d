SELECT
    site_id, push_direction, measured_dimension,
    count(*) AS n, round(avg(delta), 9) AS mean_delta, round(stddev_samp(delta) / sqrt(count(*)), 9) AS se
FROM exp2_archive
GROUP BY ALL
