-- uses: exp2_participant_profile
SELECT agent, covariate, level, count(*) AS n
FROM exp2_participant_profile UNPIVOT (level FOR covariate IN (experience, knowledge))
WHERE agent IN ('dog', 'robot')
GROUP BY ALL
