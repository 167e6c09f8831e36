WITH points AS (
    SELECT clean.aircraft_id, sample_index, clean.ts,
           sent.speed IS NULL AND clean.speed IS NOT NULL AS speed_filled,
           sent.heading IS NULL AND clean.heading IS NOT NULL AS heading_filled,
           sent.lat IS NULL AND clean.lat IS NOT NULL AS lat_filled,
           sent.lon IS NULL AND clean.lon IS NOT NULL AS lon_filled,
           lag(clean.ts) OVER (PARTITION BY clean.aircraft_id, sample_index ORDER BY point_index) AS previous_ts
    FROM block_points AS clean JOIN typed_reports AS sent USING (seq)
)
SELECT aircraft_id, sample_index, count(*) AS n_points,
       count(*) FILTER (speed_filled) AS n_speed_filled,
       count(*) FILTER (heading_filled) AS n_heading_filled,
       count(*) FILTER (lat_filled OR lon_filled) AS n_position_filled,
       count(*) - count(ts) AS n_untimed,
       max(date_diff('microsecond', previous_ts, ts) / 1e6) AS max_gap
FROM points
GROUP BY aircraft_id, sample_index
HAVING count(*) >= 2
