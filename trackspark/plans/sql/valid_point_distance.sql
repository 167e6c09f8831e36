WITH steps AS (
    SELECT seq, sqrt((x - lag(x) OVER block) ** 2 + (y - lag(y) OVER block) ** 2) AS step, true AS is_valid
    FROM block_points
    WHERE seq IN (SELECT seq FROM typed_reports WHERE lat IS NOT NULL AND lon IS NOT NULL)
    WINDOW block AS (PARTITION BY aircraft_id, sample_index ORDER BY point_index)
)
SELECT aircraft_id, sample_index, count(*) AS n_points, count(is_valid) AS n_valid, coalesce(sum(step), 0) AS distance
FROM block_points LEFT JOIN steps USING (seq)
GROUP BY aircraft_id, sample_index
HAVING count(*) >= 2
