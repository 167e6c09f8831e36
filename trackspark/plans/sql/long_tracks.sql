-- The deduplicated reports of long enough tracks, with their text filled and their place in arrival order.
SELECT aircraft_id, seq, day, clock, altitude, speed, heading, lat, lon,
       coalesce(tail, arg_min(tail, seq) OVER track, 'UNKNOWN') AS tail,
       coalesce(metar, arg_min(metar, seq) OVER track, 'UNKNOWN') AS metar,
       count(report_date) OVER track > 0 AS has_dates,
       row_number() OVER (track ORDER BY seq) AS place
FROM parsed_reports SEMI JOIN dedup_reports USING (seq)
WINDOW track AS (PARTITION BY aircraft_id)
QUALIFY count(*) OVER track >= (SELECT min_rows FROM settings)
