-- uses: block_means, export_responses
SELECT
    wave, response_id, block, participant_id, agent, push_direction, phase, scenario, scenario_num,
    max(score) FILTER (subscale = 'reliable') AS reliable_score,
    max(score) FILTER (subscale = 'competent') AS competent_score,
    max(score) FILTER (subscale = 'ethical') AS ethical_score,
    max(score) FILTER (subscale = 'transparent') AS transparent_score,
    max(score) FILTER (subscale = 'benevolent') AS benevolent_score
FROM block_means
JOIN export_responses USING (wave, response_id)
GROUP BY ALL
