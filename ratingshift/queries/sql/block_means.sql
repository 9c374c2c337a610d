-- The subscale means of every unmasked block that has all its subscales.
-- uses: answered_items
SELECT source, wave, response_id, block, phase, scenario, scenario_num, subscale, sum(rating) / count(*) AS score
FROM answered_items
WHERE NOT masked
GROUP BY source, wave, response_id, block, phase, scenario, scenario_num, subscale
QUALIFY count(*) OVER (PARTITION BY source, response_id, block) = CASE WHEN wave IS NULL THEN 4 ELSE 5 END
