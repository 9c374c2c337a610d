-- uses: exp1_summed_scores
SELECT
    participant_id, scenario_num, change_score, 1 AS intercept,
    if(push_direction = 'DOWN', 1, -1) AS x_down,
    (scenario = 'C')::INT - (scenario = 'S')::INT AS x_c,
    (scenario = 'E')::INT - (scenario = 'S')::INT AS x_e,
    (scenario = 'R')::INT - (scenario = 'S')::INT AS x_r,
    x_down * x_c AS x_down_c, x_down * x_e AS x_down_e, x_down * x_r AS x_down_r
FROM exp1_summed_scores
WHERE push_direction IN ('DOWN', 'UP') AND scenario IN ('C', 'E', 'R', 'S')
