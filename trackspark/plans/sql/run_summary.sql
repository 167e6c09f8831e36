-- What one run of the feature job yields.
SELECT (SELECT min_rows FROM settings) AS min_rows,
       (SELECT sample_size FROM settings) AS sample_size,
       (SELECT count(DISTINCT aircraft_id) FROM clean_tracks) AS processed_aircraft,
       (SELECT count(*) FROM block_features) AS n_blocks,
       count(*) AS extracted_features, avg(duration) AS mean_duration, avg(distance) AS mean_distance
FROM flight_features
