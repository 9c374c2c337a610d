SELECT
    participant_id, scenario_num, original_sample, delta, 1 AS intercept,
    if(push_direction = 'DOWN', 1, -1) AS x_down,
    (pushed_dimension = 'C')::INT - (pushed_dimension = 'S')::INT AS x_pushed_c,
    (pushed_dimension = 'E')::INT - (pushed_dimension = 'S')::INT AS x_pushed_e,
    (pushed_dimension = 'R')::INT - (pushed_dimension = 'S')::INT AS x_pushed_r,
    (measured_dimension = 'C')::INT - (measured_dimension = 'S')::INT AS x_measured_c,
    (measured_dimension = 'E')::INT - (measured_dimension = 'S')::INT AS x_measured_e,
    (measured_dimension = 'R')::INT - (measured_dimension = 'S')::INT AS x_measured_r,
    x_down * x_pushed_c AS x_down_pushed_c,
    x_down * x_pushed_e AS x_down_pushed_e,
    x_down * x_pushed_r AS x_down_pushed_r
FROM exp1_archive
WHERE participant_id IS NOT NULL
    AND push_direction IN ('DOWN', 'UP')
    AND pushed_dimension IN ('C', 'E', 'R', 'S')
    AND measured_dimension IN ('C', 'E', 'R', 'S')
