-- Slider values above 0.1 with the bandwidth of their subject and phase.
SELECT subject_id, phase, slider, stddev_samp(slider) OVER w * pow(count(*) OVER w, -0.2) AS bandwidth
FROM ${complete_drives}
WHERE slider > 0.1
WINDOW w AS (PARTITION BY subject_id, phase)
QUALIFY min(slider) OVER w < max(slider) OVER w
