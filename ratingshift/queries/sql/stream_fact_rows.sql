-- uses: exp2_response_facts
SELECT
    response_id, participant_id, site_id, scenario, scenario_num, measured_dimension,
    agent, push_direction, scenario_order, delta, change_magnitude
FROM exp2_response_facts
WHERE wave = 'replacement'
