WITH fields AS (
    SELECT source_file,
           unnest(['report_date', 'report_time', 'altitude', 'speed', 'heading', 'lat', 'lon']) AS field_name,
           unnest([r.report_date, r.report_time, r.altitude, r.speed, r.heading, r.lat, r.lon]) AS written,
           unnest([epoch(p.day), epoch(p.clock), p.altitude, p.speed, p.heading, p.lat, p.lon]) AS parsed
    FROM position_reports AS r JOIN parsed_reports AS p USING (seq)
)
SELECT source_file, field_name, count(*) - count(written) AS n_missing,
       count(written) - count(parsed) AS n_unreadable, count(parsed) AS n_readable
FROM fields
GROUP BY source_file, field_name
