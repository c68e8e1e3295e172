SELECT subject_id,
    avg(slider) FILTER (scenario_no = 3) AS scenario_3_mean,
    stddev_samp(slider) FILTER (scenario_no = 3) AS scenario_3_std,
    coalesce(if(level = 0, scenario_3_mean > 0, scenario_3_mean / level > 1), false)::INT AS scenario_3_higher,
    avg(slider) FILTER (scenario_no = 4) AS scenario_4_mean,
    stddev_samp(slider) FILTER (scenario_no = 4) AS scenario_4_std,
    coalesce(if(level = 0, scenario_4_mean > 0, scenario_4_mean / level > 1), false)::INT AS scenario_4_higher,
    avg(slider) FILTER (scenario_no = 5) AS scenario_5_mean,
    stddev_samp(slider) FILTER (scenario_no = 5) AS scenario_5_std,
    coalesce(if(level = 0, scenario_5_mean > 0, scenario_5_mean / level > 1), false)::INT AS scenario_5_higher,
    avg(slider) FILTER (scenario_no = 6) AS scenario_6_mean,
    stddev_samp(slider) FILTER (scenario_no = 6) AS scenario_6_std,
    coalesce(if(level = 0, scenario_6_mean > 0, scenario_6_mean / level > 1), false)::INT AS scenario_6_higher,
    avg(slider) FILTER (scenario_no = 7) AS scenario_7_mean,
    stddev_samp(slider) FILTER (scenario_no = 7) AS scenario_7_std,
    coalesce(if(level = 0, scenario_7_mean > 0, scenario_7_mean / level > 1), false)::INT AS scenario_7_higher,
    avg(slider) FILTER (scenario_no = 8) AS scenario_8_mean,
    stddev_samp(slider) FILTER (scenario_no = 8) AS scenario_8_std,
    coalesce(if(level = 0, scenario_8_mean > 0, scenario_8_mean / level > 1), false)::INT AS scenario_8_higher,
    avg(slider) FILTER (scenario_no = 9) AS scenario_9_mean,
    stddev_samp(slider) FILTER (scenario_no = 9) AS scenario_9_std,
    coalesce(if(level = 0, scenario_9_mean > 0, scenario_9_mean / level > 1), false)::INT AS scenario_9_higher,
    avg(slider) FILTER (scenario_no = 10) AS scenario_10_mean,
    stddev_samp(slider) FILTER (scenario_no = 10) AS scenario_10_std,
    coalesce(if(level = 0, scenario_10_mean > 0, scenario_10_mean / level > 1), false)::INT AS scenario_10_higher,
    avg(slider) FILTER (scenario_no = 11) AS scenario_11_mean,
    stddev_samp(slider) FILTER (scenario_no = 11) AS scenario_11_std,
    coalesce(if(level = 0, scenario_11_mean > 0, scenario_11_mean / level > 1), false)::INT AS scenario_11_higher,
    avg(slider) FILTER (scenario_no < 12 AND mode_name = 'Eco') AS eco_mean,
    stddev_samp(slider) FILTER (scenario_no < 12 AND mode_name = 'Eco') AS eco_std,
    coalesce(if(level = 0, eco_mean > 0, eco_mean / level > 1), false)::INT AS eco_higher,
    avg(slider) FILTER (scenario_no < 12 AND mode_name = 'Comfort') AS comfort_mean,
    stddev_samp(slider) FILTER (scenario_no < 12 AND mode_name = 'Comfort') AS comfort_std,
    coalesce(if(level = 0, comfort_mean > 0, comfort_mean / level > 1), false)::INT AS comfort_higher,
    avg(slider) FILTER (scenario_no < 12 AND mode_name = 'Sport') AS sport_mean,
    stddev_samp(slider) FILTER (scenario_no < 12 AND mode_name = 'Sport') AS sport_std,
    coalesce(if(level = 0, sport_mean > 0, sport_mean / level > 1), false)::INT AS sport_higher,
    avg(slider) FILTER (scenario_no < 12) AS all_mean,
    stddev_samp(slider) FILTER (scenario_no < 12) AS all_std,
    coalesce(if(level = 0, all_mean > 0, all_mean / level > 1), false)::INT AS all_higher,
    level AS validation_mean,
    stddev_samp(slider) FILTER (scenario_no = 12) AS validation_std
FROM (SELECT *, avg(slider) FILTER (scenario_no = 12) OVER (PARTITION BY subject_id) AS level FROM ${complete_drives})
GROUP BY subject_id, level
