-- uses: exp2_response_facts, exp2_clean_waves
WITH new_rows AS (
    SELECT participant_id, count(*) AS n_rows, sum(change_magnitude) AS magnitude_sum
    FROM exp2_response_facts
    WHERE wave = 'replacement' AND participant_id IN (
        SELECT participant_id FROM exp2_clean_waves WHERE wave = 'replacement' GROUP BY ALL HAVING count(*) = 1
    )
    GROUP BY ALL
),
old_rows AS (
    SELECT
        participant_id, count(*) AS n_rows, sum(change_magnitude) AS magnitude_sum,
        bool_or(participant_id IS NOT NULL AND scenario = 'T' AND scenario_num = 1) AS faulty
    FROM exp2_archive
    GROUP BY ALL
)
SELECT
    participant_id,
    CASE
        WHEN old_rows.n_rows IS NULL THEN 'inserted'
        WHEN new_rows.n_rows IS NOT NULL THEN 'replaced'
        WHEN faulty THEN 'removed'
        ELSE 'kept'
    END AS outcome,
    coalesce(new_rows.n_rows, if(faulty, 0, old_rows.n_rows)) AS n_rows,
    coalesce(new_rows.magnitude_sum, if(faulty, 0, old_rows.magnitude_sum)) AS magnitude_sum
FROM old_rows
FULL JOIN new_rows USING (participant_id)
