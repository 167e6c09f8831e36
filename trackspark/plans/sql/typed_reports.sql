SELECT seq, aircraft_id, day + clock AS ts, altitude, speed, heading, lat, lon, tail, metar
FROM parsed_reports
