WITH tails AS (
    SELECT normalised AS tail, count(*) AS n_blocks, count(DISTINCT aircraft_id) AS n_aircraft
    FROM block_features JOIN normalised_tails ON written = tail
    GROUP BY normalised
)
SELECT tail, n_blocks, n_aircraft, count(reg_seq) AS n_matches, count(DISTINCT icaoaircrafttype) AS n_types,
       CASE WHEN n_matches = 0 THEN 'unmatched'
            WHEN n_matches = 1 THEN 'unique'
            WHEN n_types > 1 THEN 'conflicting'
            ELSE 'repeated' END AS status
FROM tails LEFT JOIN normalised_registry ON registration = tail
GROUP BY tail, n_blocks, n_aircraft
