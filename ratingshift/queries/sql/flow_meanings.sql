-- The first meaning of every flow id in both codebooks, with how often it is listed and whether the lines differ.
WITH cleaned AS (
    SELECT experiment, line_no, nullif(nullif(trim(COLUMNS('flow_.*'), ' ' || chr(9)), ''), 'NA') AS "\0"
    FROM (SELECT 1 AS experiment, * FROM exp1_codebook UNION ALL SELECT 2, * FROM exp2_codebook)
)
SELECT
    experiment, flow_id, first(flow_key ORDER BY line_no) AS flow_key,
    count(*) AS n_lines, count(DISTINCT coalesce(flow_key, '')) > 1 AS conflicting
FROM cleaned
WHERE flow_id IS NOT NULL
GROUP BY ALL
