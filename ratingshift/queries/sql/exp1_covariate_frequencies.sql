-- uses: exp1_participant_profile
SELECT cohort, covariate, level, count(*) AS n
FROM exp1_participant_profile UNPIVOT (level FOR covariate IN (experience_rate, knowledgeable))
GROUP BY ALL
