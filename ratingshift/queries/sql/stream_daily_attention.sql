-- uses: export_responses, story_checks
WITH dated AS (
    SELECT
        source, response_id, split_part(start_date, ' ', 1) AS word,
        try_strptime(word, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS start_day
    FROM export_responses
    WHERE source = 'exp1_export' AND removed_as IS NULL
)
SELECT
    start_day, scenario_num AS story,
    count(*) AS responses, count(*) FILTER (passed) AS passed, avg(passed::INT) AS pass_rate
FROM dated
JOIN story_checks USING (source, response_id)
WHERE start_day IS NOT NULL AND regexp_full_match(word, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
GROUP BY start_day, scenario_num
