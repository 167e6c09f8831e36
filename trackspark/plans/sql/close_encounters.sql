WITH close AS (
    SELECT a.aircraft_id AS aircraft_a, b.aircraft_id AS aircraft_b, grid_time,
           sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2 + (a.z - b.z) ** 2) AS distance
    FROM resampled_tracks AS a JOIN resampled_tracks AS b USING (grid_time)
    WHERE a.aircraft_id < b.aircraft_id AND distance < 1852
),
runs AS (
    SELECT *, epoch(grid_time) - 10 * row_number() OVER (PARTITION BY aircraft_a, aircraft_b ORDER BY grid_time) AS run
    FROM close
)
SELECT aircraft_a, aircraft_b, min(grid_time) AS start_time, max(grid_time) AS end_time,
       count(*) AS n_instants, min(distance) AS min_distance
FROM runs
GROUP BY aircraft_a, aircraft_b, run
