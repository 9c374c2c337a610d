-- uses: exp2_response_facts, exp2_clean_waves
SELECT * EXCLUDE (wave, response_id)
FROM exp2_response_facts
WHERE participant_id IN (SELECT participant_id FROM exp2_clean_waves GROUP BY ALL HAVING count(*) = 1)
