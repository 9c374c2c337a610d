-- uses: exp2_summed_scores
WITH means AS (
    SELECT participant_id, count(*) AS n_stories, round(avg(COLUMNS('.*_score$')), 9) AS "\0"
    FROM exp2_summed_scores
    WHERE agent <> 'person'
    GROUP BY ALL
)
SELECT *
FROM (SELECT DISTINCT participant_id, agent FROM exp2_summed_scores WHERE agent <> 'person')
JOIN (SELECT DISTINCT participant_id, experience, knowledge FROM exp2_archive) USING (participant_id)
JOIN means USING (participant_id)
