WITH points AS (
    SELECT aircraft_id, ts,
           (radius + 9144) * cos(radians(lat)) * cos(radians(lon)) AS x,
           (radius + 9144) * cos(radians(lat)) * sin(radians(lon)) AS y,
           (radius * (1 - 0.00669437999014) + 9144) * sin(radians(lat)) AS z
    FROM (SELECT *, 6378137 / sqrt(1 - 0.00669437999014 * sin(radians(lat)) ** 2) AS radius FROM valid_fixes)
)
SELECT aircraft_id, ts, lag(ts) OVER track AS previous_ts, date_diff('microsecond', previous_ts, ts) / 1e6 AS elapsed,
       sqrt((x - lag(x) OVER track) ** 2 + (y - lag(y) OVER track) ** 2 + (z - lag(z) OVER track) ** 2) AS step_m,
       step_m / elapsed AS implied_speed
FROM points
WINDOW track AS (PARTITION BY aircraft_id ORDER BY ts)
QUALIFY implied_speed > 1000
