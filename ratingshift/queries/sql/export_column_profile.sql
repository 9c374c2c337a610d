-- uses: export_cells
SELECT
    source, column_name,
    coalesce(sum(copies) FILTER (cell IS NULL), 0)::BIGINT AS n_blank,
    coalesce(sum(copies) FILTER (cell = '-1'), 0)::BIGINT AS n_sentinel,
    coalesce(sum(copies) FILTER (rating IS NOT NULL), 0)::BIGINT AS n_number,
    coalesce(sum(copies) FILTER (cell IS NOT NULL AND number IS NULL), 0)::BIGINT AS n_text,
    min(rating) AS min_number,
    max(rating) AS max_number,
    CASE
        WHEN count(*) FILTER (cell NOT IN ('TRUE', 'FALSE', 'True', 'False', 'true', 'false', 'T', 'F')) = 0
            THEN 'boolean'
        WHEN n_text = 0 THEN 'double'
        ELSE 'string'
    END AS guessed_type
FROM export_cells
WHERE recorded_at IS NOT NULL
GROUP BY source, column_name
