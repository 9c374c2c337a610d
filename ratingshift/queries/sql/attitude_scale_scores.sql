-- uses: exp1_finished_cells
WITH items AS (
    SELECT
        response_id,
        column_name[10:]::INT AS item,
        try_cast(regexp_extract(cell, '^[0-9.]*') AS DOUBLE) AS parsed,
        if(item IN (4, 6, 9, 12, 14, 16), 8 - parsed, parsed) AS item_score
    FROM exp1_finished_cells
    WHERE starts_with(column_name, 'pas_rate_')
)
SELECT
    response_id, item, parsed AS answer, item_score,
    if(count(item_score) OVER response = 17, sum(item_score) OVER response, NULL) AS pas_sum
FROM items
WINDOW response AS (PARTITION BY response_id)
