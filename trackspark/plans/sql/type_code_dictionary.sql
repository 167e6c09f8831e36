SELECT icaoaircrafttype, type_code, row_number() OVER (ORDER BY icaoaircrafttype) AS label_code,
       count(*) AS n_rows, count(DISTINCT aircraft_id) AS n_aircraft
FROM enriched_blocks
GROUP BY icaoaircrafttype, type_code
