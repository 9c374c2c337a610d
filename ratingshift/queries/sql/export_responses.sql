-- Every distinct response with its cleaned attributes, and the first rule that removes it, if any does.
-- uses: export_cells
SELECT
    source, response_id, site_id, copies,
    CASE source WHEN 'exp2_export' THEN 'first' WHEN 'exp2_replacement' THEN 'replacement' END AS wave,
    max(answer) FILTER (column_name = 'participant_id') AS participant_id,
    max(answer) FILTER (column_name = 'start_date') AS start_date,
    max(answer) FILTER (column_name = 'push_direction') AS push_direction,
    max(answer) FILTER (column_name = 'agent') AS agent,
    max(rating) FILTER (column_name IN ('experience', 'experience_rate')) AS experience,
    max(rating) FILTER (column_name IN ('knowledge', 'knowledgeable')) AS knowledge,
    coalesce(sum(rating) FILTER (starts_with(column_name, 'base_attention')), 0) AS base_attn,
    coalesce(sum(rating) FILTER (starts_with(column_name, 'push_attention')), 0) AS push_attn,
    CASE
        WHEN source = 'exp1_export' THEN
            CASE WHEN max(cell) FILTER (column_name = 'finished') IS DISTINCT FROM 'TRUE' THEN 'unfinished' END
        WHEN max(cell) FILTER (column_name = 'exclude_flag') IS DISTINCT FROM 'N' THEN 'excluded'
        WHEN source = 'exp2_export' AND bool_or(column_name = 't_scenario' AND (cell IS NULL OR number = 1))
            THEN 'faulty_story'
        WHEN base_attn < 1 OR push_attn < 1 THEN 'inattentive'
    END AS removed_as
FROM export_cells
GROUP BY source, response_id, site_id, copies
