-- uses: paired_phase_scores
SELECT
    wave, response_id, measured_dimension,
    count(*) AS n_pairs,
    count(*) - count(delta) AS n_missing,
    if(n_missing = 0, round(sum(delta), 9), NULL) AS strict_sum,
    if(n_missing = 0, round(avg(delta), 9), NULL) AS strict_mean,
    round(avg(delta), 9) AS available_mean
FROM paired_phase_scores
GROUP BY wave, response_id, measured_dimension
