SELECT icaoaircrafttype, feature, count(value) AS n_values,
       count(DISTINCT aircraft_id) FILTER (value IS NOT NULL) AS n_aircraft,
       avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, median(value) AS median_value, max(value) AS max_value
FROM flight_features
UNPIVOT INCLUDE NULLS (value FOR feature IN (duration, mean_speed, mean_changeofheading, distance))
GROUP BY icaoaircrafttype, feature
