WITH neighbours AS (
    SELECT seq, place, field, value,
           arg_max(value, place) OVER forward AS before, max(if(value IS NULL, NULL, place)) OVER forward AS before_at,
           arg_min(value, place) OVER backward AS after, min(if(value IS NULL, NULL, place)) OVER backward AS after_at
    FROM long_tracks UNPIVOT INCLUDE NULLS (value FOR field IN (altitude, speed, heading, lat, lon))
    WINDOW forward AS (PARTITION BY aircraft_id, field ORDER BY place),
           backward AS (PARTITION BY aircraft_id, field ORDER BY place DESC)
),
interpolated AS (
    SELECT seq, field,
           coalesce(value, before + (after - before) * (place - before_at) / (after_at - before_at),
                    before, after) AS value
    FROM neighbours
),
filled AS (
    SELECT seq,
           max(value) FILTER (field = 'altitude') AS altitude,
           max(value) FILTER (field = 'speed') AS speed,
           max(value) FILTER (field = 'heading') AS heading,
           max(value) FILTER (field = 'lat') AS lat,
           max(value) FILTER (field = 'lon') AS lon
    FROM interpolated
    GROUP BY seq
),
points AS (
    SELECT aircraft_id, day + clock AS ts, tail, metar, filled.*
    FROM long_tracks JOIN filled USING (seq)
    WHERE has_dates
)
SELECT aircraft_id, row_number() OVER (PARTITION BY aircraft_id ORDER BY ts NULLS LAST, seq) - 1 AS point_index,
       seq, ts, altitude, speed, heading, lat, lon, tail, metar,
       (radius + 9144) * cos(radians(lat)) * cos(radians(lon)) AS x,
       (radius + 9144) * cos(radians(lat)) * sin(radians(lon)) AS y,
       (radius * (1 - 0.00669437999014) + 9144) * sin(radians(lat)) AS z
FROM (SELECT *, 6378137 / sqrt(1 - 0.00669437999014 * sin(radians(lat)) ** 2) AS radius FROM points)
