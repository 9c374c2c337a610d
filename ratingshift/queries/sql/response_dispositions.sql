-- uses: export_responses, block_means
WITH pairs AS (
    SELECT source, response_id, count(*) AS stories
    FROM block_means AS base
    JOIN block_means AS pushed USING (source, response_id, scenario, subscale)
    WHERE base.phase = 'baseline' AND pushed.phase = 'push' AND subscale = 'reliable'
    GROUP BY ALL
),
settled AS (
    SELECT source, response_id, copies, stories, CASE
        WHEN removed_as IS NOT NULL THEN removed_as
        WHEN participant_id IS NULL THEN 'no_id'
        WHEN count(*) OVER (PARTITION BY wave IS NULL, removed_as, participant_id) > 1 THEN 'shared_id'
        WHEN stories IS NULL THEN 'no_complete_story'
        ELSE 'used'
    END AS disposition
    FROM export_responses
    LEFT JOIN pairs USING (source, response_id)
)
SELECT source, response_id, copies, disposition, if(disposition = 'used', stories, 0)::INT AS stories_used
FROM settled
