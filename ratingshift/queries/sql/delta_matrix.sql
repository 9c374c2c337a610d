WITH cells AS (
    SELECT participant_id, measured_dimension, pushed_dimension, count(DISTINCT delta) = 1 AS clear, max(delta) AS delta
    FROM exp2_archive
    WHERE participant_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    participant_id, measured_dimension,
    max(delta) FILTER (clear AND pushed_dimension = 'B') AS pushed_b,
    max(delta) FILTER (clear AND pushed_dimension = 'C') AS pushed_c,
    max(delta) FILTER (clear AND pushed_dimension = 'E') AS pushed_e,
    max(delta) FILTER (clear AND pushed_dimension = 'R') AS pushed_r,
    max(delta) FILTER (clear AND pushed_dimension = 'T') AS pushed_t,
    (count(*) FILTER (NOT clear AND pushed_dimension IN ('B', 'C', 'E', 'R', 'T')))::INT AS conflicts
FROM cells
GROUP BY ALL
