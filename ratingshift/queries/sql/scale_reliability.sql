-- From the full covariance matrix of each scale's items.
-- uses: answered_items, attitude_scale_scores
WITH answers AS (
    SELECT
        if(wave IS NULL, 1, 2) AS experiment, phase, subscale AS scale, item::VARCHAR AS item, rating,
        to_json((source, response_id, scenario, scenario_num)) AS observation, if(wave IS NULL, 4, 3) AS k
    FROM answered_items
    WHERE NOT masked
    UNION ALL
    SELECT 1, 'attitude', 'pas', item::VARCHAR, item_score, to_json(response_id), 17 FROM attitude_scale_scores
),
complete AS (
    FROM answers QUALIFY count(rating) OVER (PARTITION BY experiment, phase, scale, observation) = k
),
matrix AS (
    SELECT experiment, phase, scale, one.item AS a, two.item AS b, covar_samp(one.rating, two.rating) AS entry
    FROM complete AS one
    JOIN complete AS two USING (experiment, phase, scale, observation)
    GROUP BY ALL
),
items AS (
    SELECT experiment, phase, scale, item, k, count(*) AS n, avg(rating) AS item_mean, stddev_samp(rating) AS item_sd
    FROM complete
    GROUP BY ALL
    HAVING n >= 2
)
SELECT
    experiment, phase, scale, item, n, item_mean, item_sd,
    k / (k - 1) * (1 - sum(entry) FILTER (a = b) / nullif(sum(entry), 0)) AS alpha,
    (k - 1) / (k - 2) * (
        1 - sum(entry) FILTER (a = b AND a <> item) / nullif(sum(entry) FILTER (item NOT IN (a, b)), 0)
    ) AS alpha_without,
    sum(entry) FILTER (a = item AND b <> item)
        / nullif(item_sd * sqrt(sum(entry) FILTER (item NOT IN (a, b))), 0) AS item_rest_r
FROM items
JOIN matrix USING (experiment, phase, scale)
GROUP BY experiment, phase, scale, item, k, n, item_mean, item_sd
