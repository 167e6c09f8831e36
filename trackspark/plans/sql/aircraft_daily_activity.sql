SELECT aircraft_id, entry_time::DATE AS flight_day, count(*) AS n_blocks,
       sum(duration) AS total_duration, sum(distance) AS total_distance,
       sum(mean_speed * duration) / nullif(sum(duration), 0) AS mean_speed
FROM flight_features_no_registry
WHERE entry_time IS NOT NULL
GROUP BY aircraft_id, flight_day
