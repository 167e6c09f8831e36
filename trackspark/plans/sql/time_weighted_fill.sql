WITH instants AS (
    SELECT *, epoch_us(ts) AS now
    FROM typed_reports
    WHERE aircraft_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY aircraft_id, ts)
),
neighbours AS (
    SELECT aircraft_id, ts, seq, now, field, value AS known,
           arg_max(value, now) OVER forward AS before, max(if(value IS NULL, NULL, now)) OVER forward AS before_at,
           arg_min(value, now) OVER backward AS after, min(if(value IS NULL, NULL, now)) OVER backward AS after_at
    FROM instants UNPIVOT INCLUDE NULLS (value FOR field IN (altitude, speed, heading, lat, lon))
    WINDOW forward AS (PARTITION BY aircraft_id, field ORDER BY ts),
           backward AS (PARTITION BY aircraft_id, field ORDER BY ts DESC)
),
filled AS (
    SELECT *,
           if(after_at - before_at <= 600e6, (now - before_at) / (after_at - before_at), NULL) AS share,
           before + (after - before - 360 * floor((after - before + 180) / 360)) * share AS angle,
           coalesce(known, CASE field WHEN 'heading' THEN angle - 360 * floor(angle / 360)
                                      WHEN 'lon' THEN angle - 360 * floor((angle + 180) / 360)
                                      ELSE before + (after - before) * share END) AS value
    FROM neighbours
)
SELECT aircraft_id, ts, seq,
       max(value) FILTER (field = 'altitude') AS altitude,
       max(value) FILTER (field = 'speed') AS speed,
       max(value) FILTER (field = 'heading') AS heading,
       max(value) FILTER (field = 'lat') AS lat,
       max(value) FILTER (field = 'lon') AS lon
FROM filled
GROUP BY aircraft_id, ts, seq
