-- Raw samples with null for non-finite numbers. Casting a double to an integer rounds half to even.
SELECT *, CAST(time_s * 100 AS BIGINT) AS tick
FROM (
    SELECT * REPLACE (
        CASE WHEN isfinite(time_s) THEN time_s END AS time_s,
        CASE WHEN isfinite(ecg) THEN ecg END AS ecg,
        CASE WHEN isfinite(gsr) THEN gsr END AS gsr,
        CASE WHEN isfinite(slider_value) THEN slider_value END AS slider_value)
    FROM sensor_samples
)
