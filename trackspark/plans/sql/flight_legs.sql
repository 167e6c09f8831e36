SELECT aircraft_id, leg_index, min(ts) AS start_time, max(ts) AS end_time, count(*) AS n_fixes,
       date_diff('microsecond', start_time, end_time) / 1e6 AS duration,
       avg(speed) AS mean_speed, max(altitude) AS max_altitude
FROM leg_fixes
GROUP BY aircraft_id, leg_index
