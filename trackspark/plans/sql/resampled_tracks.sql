WITH points AS (
    SELECT aircraft_id, epoch_us(ts) AS now, x, y, z
    FROM valid_fixes JOIN ecef_at_reported_altitude USING (aircraft_id, seq)
    WHERE altitude IS NOT NULL
),
instants AS (SELECT DISTINCT aircraft_id, (now // 10000000 + unnest(range(-1, 8))) * 10000000 AS instant FROM points),
brackets AS (
    SELECT instants.aircraft_id, instant, a, b, if(a.now = b.now, 0, (instant - a.now) / (b.now - a.now)) AS share
    FROM instants
    ASOF JOIN points AS a ON a.aircraft_id = instants.aircraft_id AND instant >= a.now
    ASOF JOIN points AS b ON b.aircraft_id = instants.aircraft_id AND instant <= b.now
    WHERE b.now - a.now <= 60e6
)
SELECT aircraft_id, make_timestamp(instant) AS grid_time,
       a.x + (b.x - a.x) * share AS x,
       a.y + (b.y - a.y) * share AS y,
       a.z + (b.z - a.z) * share AS z
FROM brackets
