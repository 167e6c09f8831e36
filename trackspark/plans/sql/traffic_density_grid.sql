SELECT floor(lat * 64)::INTEGER AS cell_lat, floor(lon * 64)::INTEGER AS cell_lon, count(*) AS n_fixes,
       count(DISTINCT aircraft_id) AS n_aircraft, avg(speed) AS mean_speed, median(altitude) AS median_altitude
FROM valid_fixes
GROUP BY cell_lat, cell_lon
