-- uses: export_responses
SELECT
    agent, push_direction,
    count(*) FILTER (wave = 'first') AS first_responses,
    count(*) FILTER (wave = 'replacement') AS replacement_responses,
    count(DISTINCT participant_id) AS participants
FROM export_responses
WHERE wave IS NOT NULL AND removed_as IS NULL
GROUP BY ALL
