-- uses: export_cells, export_responses
SELECT
    wave, response_id, participant_id, agent, push_direction,
    max(answer) FILTER (column_name = 't_scenario') AS t_scenario,
    max(answer) FILTER (column_name = 'base_1t_reliable') AS base_1t_reliable,
    max(answer) FILTER (column_name = 'push_rate_t_reliable') AS push_rate_t_reliable,
    max(answer) FILTER (column_name = 'reviewer_note') AS reviewer_note,
    max(answer) FILTER (column_name = 'device') AS device,
    max(answer) FILTER (column_name = 'feedback') AS feedback
FROM export_cells
JOIN export_responses USING (source, response_id)
WHERE wave IS NOT NULL AND (removed_as IS NULL OR removed_as = 'inattentive')
GROUP BY ALL
