WITH sent AS (
    SELECT aircraft_id, ts, normalised,
           row_number() OVER (PARTITION BY aircraft_id ORDER BY ts, seq) AS place,
           place - row_number() OVER (PARTITION BY aircraft_id, normalised ORDER BY ts, seq) AS run
    FROM typed_reports JOIN normalised_tails ON written = tail
    WHERE aircraft_id IS NOT NULL AND ts IS NOT NULL AND normalised <> ''
)
SELECT aircraft_id, row_number() OVER runs - 1 AS run_index, normalised AS tail, min(ts) AS first_seen,
       max(ts) AS last_seen, lead(min(ts)) OVER runs AS replaced_at, count(*) AS n_reports
FROM sent
GROUP BY aircraft_id, normalised, run
WINDOW runs AS (PARTITION BY aircraft_id ORDER BY min(place))
