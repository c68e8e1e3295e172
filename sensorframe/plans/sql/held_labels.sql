-- Trend and label of the enclosing statement's `sliders`, which have a `drive`, an `id` and a `slider`.
WITH differences AS (
    SELECT *, row_number() OVER w AS n, slider - lag(slider) OVER w AS difference
    FROM sliders
    WINDOW w AS (PARTITION BY drive ORDER BY id)
),
opened AS (
    SELECT *,
        CASE WHEN n <= 2 THEN max(difference) FILTER (n = 3) OVER (PARTITION BY drive) ELSE difference END AS change
    FROM differences
),
trends AS (
    SELECT *, CASE WHEN n >= 500 THEN sum(change) OVER (PARTITION BY drive ORDER BY n ROWS 499 PRECEDING) END AS trend
    FROM opened
)
SELECT *, coalesce(last_value(CASE WHEN trend > 0.05 THEN 1 WHEN trend < -0.05 THEN 0 END IGNORE NULLS)
    OVER (PARTITION BY drive ORDER BY n), 0) AS stressed
FROM trends
