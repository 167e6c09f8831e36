WITH steps AS (
    SELECT *,
           heading - lag(heading) OVER block AS turn,
           sqrt((x - lag(x) OVER block) ** 2 + (y - lag(y) OVER block) ** 2) AS step
    FROM block_points
    WINDOW block AS (PARTITION BY aircraft_id, sample_index ORDER BY point_index)
)
SELECT aircraft_id, first(tail ORDER BY point_index) AS tail, sample_index,
       first(ts ORDER BY point_index) AS entry_time,
       last(ts ORDER BY point_index) AS exit_time,
       coalesce(date_diff('microsecond', entry_time, exit_time) / 1e6, 0) AS duration,
       coalesce(avg(speed), 0) AS mean_speed,
       coalesce(avg(abs(turn - 360 * floor((turn + 180) / 360))), 0) AS mean_changeofheading,
       if(count(x + y) = count(*), sum(step), NULL) AS distance
FROM steps
GROUP BY aircraft_id, sample_index
HAVING count(*) >= 2
