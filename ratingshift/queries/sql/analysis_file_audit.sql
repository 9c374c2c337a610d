WITH archived AS (
    SELECT
        'exp1_archive' AS source, participant_id, scenario, scenario_num, measured_dimension, delta, change_magnitude,
        to_json(exp1_archive) AS whole_row,
        to_json((site_id, push_direction, pas_sum, knowledgeable, experience_rate, original_sample)) AS attributes,
        ['R', 'C', 'E', 'S'] AS letters,
        [reliable_score, capable_score, ethical_score, sincere_score] AS baselines,
        [push_reliable_score, push_capable_score, push_ethical_score, push_sincere_score] AS pushes
    FROM exp1_archive
    UNION ALL
    SELECT
        'exp2_archive', participant_id, scenario, scenario_num, measured_dimension, delta, change_magnitude,
        to_json(exp2_archive),
        to_json((site_id, push_direction, agent, experience, knowledge)),
        ['R', 'C', 'E', 'T', 'B'],
        [reliable_score, competent_score, ethical_score, transparent_score, benevolent_score],
        [push_reliable_score, push_competent_score, push_ethical_score, push_transparent_score, push_benevolent_score]
    FROM exp2_archive
),
stories AS (
    SELECT
        source, participant_id,
        NOT list_has_all(list(measured_dimension), any_value(letters)) AS incomplete,
        count(DISTINCT baselines || pushes) > 1 AS conflicting
    FROM archived
    GROUP BY source, participant_id, scenario, scenario_num
),
by_story AS (
    SELECT
        source, participant_id AS id, count(*) AS stories,
        count(*) FILTER (incomplete) AS incomplete_stories, count(*) FILTER (conflicting) AS conflicting_stories
    FROM stories
    GROUP BY ALL
),
by_row AS (
    SELECT
        source, participant_id, count(*) AS n_rows, count(*) - count(DISTINCT whole_row) AS repeated_rows,
        count(DISTINCT attributes) AS attribute_sets,
        count(*) FILTER (
            place IS NULL
            OR abs(delta - (pushes[place] - baselines[place])) > 1e-9
            OR abs(change_magnitude - abs(delta)) > 1e-9
        ) AS wrong_rows
    FROM (SELECT *, list_position(letters, measured_dimension) AS place FROM archived)
    GROUP BY ALL
)
SELECT
    by_row.source, participant_id, n_rows, repeated_rows, stories, incomplete_stories, conflicting_stories,
    attribute_sets, wrong_rows,
    participant_id IS NOT NULL AND attribute_sets = 1
        AND greatest(repeated_rows, incomplete_stories, conflicting_stories, wrong_rows) = 0 AS sound
FROM by_row
JOIN by_story ON by_row.source = by_story.source AND participant_id IS NOT DISTINCT FROM id
