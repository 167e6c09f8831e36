SELECT seq, aircraft_id, coalesce(altitude * 0.3048, 9144) AS height_m,
       (radius + height_m) * cos(radians(lat)) * cos(radians(lon)) AS x,
       (radius + height_m) * cos(radians(lat)) * sin(radians(lon)) AS y,
       (radius * (1 - 0.00669437999014) + height_m) * sin(radians(lat)) AS z
FROM (SELECT *, 6378137 / sqrt(1 - 0.00669437999014 * sin(radians(lat)) ** 2) AS radius FROM typed_reports)
