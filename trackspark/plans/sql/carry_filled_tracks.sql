WITH points AS (
    SELECT aircraft_id, seq, if(has_dates, day, DATE '1970-01-01') + clock AS ts, tail, metar,
           coalesce(arg_max(altitude, seq) OVER so_far, arg_min(altitude, seq) OVER track) AS altitude,
           coalesce(arg_max(speed, seq) OVER so_far, arg_min(speed, seq) OVER track) AS speed,
           coalesce(arg_max(heading, seq) OVER so_far, arg_min(heading, seq) OVER track) AS heading,
           coalesce(arg_max(lat, seq) OVER so_far, arg_min(lat, seq) OVER track) AS lat,
           coalesce(arg_max(lon, seq) OVER so_far, arg_min(lon, seq) OVER track) AS lon
    FROM long_tracks
    WINDOW track AS (PARTITION BY aircraft_id), so_far AS (PARTITION BY aircraft_id ORDER BY seq)
)
SELECT aircraft_id, row_number() OVER (PARTITION BY aircraft_id ORDER BY ts NULLS LAST, seq) - 1 AS point_index,
       seq, ts, altitude, speed, heading, lat, lon, tail, metar,
       (radius + 9144) * cos(radians(lat)) * cos(radians(lon)) AS x,
       (radius + 9144) * cos(radians(lat)) * sin(radians(lon)) AS y,
       (radius * (1 - 0.00669437999014) + 9144) * sin(radians(lat)) AS z
FROM (SELECT *, 6378137 / sqrt(1 - 0.00669437999014 * sin(radians(lat)) ** 2) AS radius FROM points)
