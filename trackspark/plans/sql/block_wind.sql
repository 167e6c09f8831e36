WITH winds AS (
    SELECT aircraft_id, sample_index, heading,
           regexp_extract(' ' || metar || ' ', '[\t-\r ]((\d{3}|VRB)\d{2,3})(G\d{2,3})?KT[\t-\r ]', 1) AS wind,
           TRY_CAST(substr(wind, 1, 3) AS DOUBLE) AS direction,
           TRY_CAST(substr(wind, 4) AS DOUBLE) AS wind_speed
    FROM block_points
)
SELECT aircraft_id, sample_index, count(wind_speed) AS n_wind, avg(wind_speed) AS mean_wind_speed,
       avg(wind_speed * cos(radians(direction - heading))) AS mean_headwind
FROM winds
GROUP BY aircraft_id, sample_index
HAVING count(*) >= 2
