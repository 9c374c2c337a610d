SELECT * REPLACE (
    nullif(nullif(trim(participant_id, ' ' || chr(9)), ''), 'NA') AS participant_id,
    nullif(nullif(trim(scenario, ' ' || chr(9)), ''), 'NA') AS scenario,
    nullif(nullif(trim(push_direction, ' ' || chr(9)), ''), 'NA') AS push_direction,
    nullif(nullif(trim(delta_name, ' ' || chr(9)), ''), 'NA') AS delta_name,
    nullif(nullif(trim(measured_dimension, ' ' || chr(9)), ''), 'NA') AS measured_dimension,
    nullif(nullif(trim(pushed_dimension, ' ' || chr(9)), ''), 'NA') AS pushed_dimension,
    nullif(nullif(trim(scenario_order, ' ' || chr(9)), ''), 'NA') AS scenario_order,
    nullif(nullif(trim(original_sample, ' ' || chr(9)), ''), 'NA') AS original_sample
)
FROM exp1_archive
