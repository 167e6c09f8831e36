SELECT aircraft_id, ts, seq, altitude, speed, heading, lat, lon, tail, metar
FROM typed_reports
WHERE aircraft_id IS NOT NULL AND ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY seq = min(seq) OVER (PARTITION BY aircraft_id, ts)
