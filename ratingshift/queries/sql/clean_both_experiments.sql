-- uses: response_dispositions, exp1_fact_table, exp2_fact_table
WITH responses AS (
    SELECT
        source[4]::INT AS experiment,
        sum(copies)::BIGINT AS rows_read,
        count(*) FILTER (disposition IN ('no_id', 'shared_id', 'no_complete_story', 'used')) AS responses_kept,
        count(*) FILTER (disposition IN ('no_id', 'shared_id')) AS responses_set_aside
    FROM response_dispositions
    GROUP BY ALL
),
written (experiment, participants, fact_rows, magnitude_sum) AS (
    SELECT 1, count(DISTINCT participant_id), count(*), sum(change_magnitude) FROM exp1_fact_table
    UNION ALL
    SELECT 2, count(DISTINCT participant_id), count(*), sum(change_magnitude) FROM exp2_fact_table
)
SELECT
    experiment,
    coalesce(rows_read, 0) AS rows_read,
    coalesce(responses_kept, 0) AS responses_kept,
    coalesce(responses_set_aside, 0) AS responses_set_aside,
    participants, fact_rows,
    coalesce(magnitude_sum, 0) AS magnitude_sum
FROM written
LEFT JOIN responses USING (experiment)
