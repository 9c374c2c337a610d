-- What the name of each rating column says.
-- uses: export_cells
WITH parsed AS (
    SELECT column_name, regexp_extract(
        column_name,
        '^((?:s|base_|push_rate_|push_)([1-5]?)([bretc]))_(?:rate_)?([a-z]+|[0-9]+)$',
        ['block', 'story', 'letter', 'item']
    ) AS part
    FROM (SELECT DISTINCT column_name FROM export_cells)
)
SELECT
    column_name, part.block, part.item,
    CASE part.story WHEN '' THEN 'push' ELSE 'baseline' END AS phase,
    upper(part.letter) AS scenario,
    try_cast(part.story AS INT) AS scenario_num,
    CASE
        WHEN part.item IN ('1', '5', '9', '13', 'reliable', 'dependable', 'consistent') THEN 'reliable'
        WHEN part.item IN ('2', '6', '10', '14') THEN 'sincere'
        WHEN part.item IN ('3', '7', '11', '15') THEN 'capable'
        WHEN part.item IN ('4', '8', '12', '16', 'ethical', 'principled', 'moral') THEN 'ethical'
        WHEN part.item IN ('competent', 'capable', 'skilled') THEN 'competent'
        WHEN part.item IN ('transparent', 'genuine', 'authentic') THEN 'transparent'
        WHEN part.item IN ('benevolent', 'kind', 'considerate') THEN 'benevolent'
    END AS subscale
FROM parsed
WHERE part.block <> ''
