-- uses: export_responses, story_checks
SELECT
    site_id,
    count(DISTINCT response_id) AS responses,
    count(DISTINCT response_id) FILTER (NOT passed) AS responses_failing,
    count(*) FILTER (NOT passed) AS stories_failing,
    responses_failing / responses AS loss_by_person,
    stories_failing / count(*) AS loss_by_story
FROM export_responses
JOIN story_checks USING (source, response_id)
WHERE source = 'exp1_export' AND removed_as IS NULL
GROUP BY site_id
