WITH points AS (
    SELECT *, (row_number() OVER (PARTITION BY aircraft_id, leg_index ORDER BY ts) - 1) // 100 AS sample_index
    FROM leg_fixes JOIN ecef_at_reported_altitude USING (aircraft_id, seq)
    WHERE altitude IS NOT NULL
),
steps AS (
    SELECT *,
           heading - lag(heading IGNORE NULLS) OVER block AS turn,
           sqrt((x - lag(x) OVER block) ** 2 + (y - lag(y) OVER block) ** 2 + (z - lag(z) OVER block) ** 2) AS step
    FROM points
    WINDOW block AS (PARTITION BY aircraft_id, leg_index, sample_index ORDER BY ts)
)
SELECT aircraft_id, leg_index, sample_index, min(ts) AS entry_time, max(ts) AS exit_time,
       date_diff('microsecond', entry_time, exit_time) / 1e6 AS duration,
       coalesce(avg(speed), 0) AS mean_speed,
       coalesce(avg(abs(turn - 360 * floor((turn + 180) / 360))), 0) AS mean_changeofheading,
       sum(step) AS distance_3d,
       (last(altitude ORDER BY ts) - first(altitude ORDER BY ts)) * 60 / duration AS climb_rate
FROM steps
GROUP BY aircraft_id, leg_index, sample_index
HAVING count(*) >= 2
