-- uses: block_means
SELECT
    wave, response_id, scenario, base.scenario_num, upper(subscale[1]) AS measured_dimension,
    base.score AS baseline, pushed.score AS push,
    pushed.score - base.score AS delta, abs(pushed.score - base.score) AS change_magnitude
FROM (FROM block_means WHERE phase = 'push' AND wave IS NOT NULL) AS pushed
LEFT JOIN (FROM block_means WHERE phase = 'baseline') AS base USING (wave, response_id, scenario, subscale)
