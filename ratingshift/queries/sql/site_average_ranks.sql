SELECT
    site_id, participant_id, scenario, measured_dimension, magnitude,
    rank() OVER (ORDER BY magnitude) + (count(*) OVER (PARTITION BY magnitude) - 1) / 2 AS overall_rank,
    rank() OVER (PARTITION BY site_id ORDER BY magnitude) + (count(*) OVER (PARTITION BY site_id, magnitude) - 1) / 2
        AS site_rank
FROM (SELECT *, round(change_magnitude, 9) AS magnitude FROM exp2_archive)
