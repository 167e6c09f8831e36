WITH labelled AS (
    SELECT blocks.* REPLACE (normalised AS tail), reg_seq,
           coalesce(icao24, 'UNKNOWN') AS icao24, coalesce(icaoaircrafttype, 'UNKNOWN') AS icaoaircrafttype,
           manufacturer, model_name, built, notes,
           row_number() OVER (ORDER BY aircraft_id, sample_index, reg_seq) AS place
    FROM block_features AS blocks
    JOIN normalised_tails ON written = tail
    LEFT JOIN normalised_registry ON registration = normalised
)
SELECT * EXCLUDE (place, first_seen), dense_rank() OVER (ORDER BY first_seen) AS type_code
FROM (SELECT *, min(place) OVER (PARTITION BY icaoaircrafttype) AS first_seen FROM labelled)
