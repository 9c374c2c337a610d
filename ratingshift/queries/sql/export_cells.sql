-- Every text cell of every distinct response: trimmed, null if blank, and as a number where it is one.
WITH raw_cells AS (
    SELECT 'exp1_export' AS source, *
    FROM (SELECT response_id AS id, *, count(*) AS copies FROM exp1_export GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (id, site_id, recorded_at, copies))))
    UNION ALL
    SELECT 'exp2_export', *
    FROM (SELECT response_id AS id, *, count(*) AS copies FROM exp2_export GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (id, site_id, recorded_at, copies))))
    UNION ALL
    SELECT 'exp2_replacement', *
    FROM (SELECT response_id AS id, *, count(*) AS copies FROM exp2_replacement GROUP BY ALL)
    UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (id, site_id, recorded_at, copies))))
)
SELECT
    source, id AS response_id, site_id, recorded_at, copies, column_name,
    nullif(nullif(trim(raw, ' ' || chr(9)), ''), 'NA') AS cell,
    CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(cell AS DOUBLE) END AS number,
    nullif(cell, '-1') AS answer,
    CASE WHEN cell <> '-1' THEN number END AS rating
FROM raw_cells
