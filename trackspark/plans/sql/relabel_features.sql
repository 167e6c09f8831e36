WITH labelled AS (
    SELECT blocks.* REPLACE (normalised AS tail), origin, origin_seq,
           coalesce(icao24, 'UNKNOWN') AS icao24, coalesce(icaoaircrafttype, 'UNKNOWN') AS icaoaircrafttype
    FROM block_features AS blocks
    JOIN normalised_tails ON written = tail
    LEFT JOIN upsert_registry ON registration = normalised
),
old_codes AS (SELECT DISTINCT icaoaircrafttype, type_code FROM enriched_blocks),
codes AS (
    SELECT * FROM old_codes
    UNION ALL
    SELECT icaoaircrafttype, (SELECT max(type_code) FROM old_codes) + row_number() OVER (ORDER BY icaoaircrafttype)
    FROM (SELECT icaoaircrafttype FROM labelled EXCEPT SELECT icaoaircrafttype FROM old_codes)
)
SELECT *
FROM labelled JOIN codes USING (icaoaircrafttype)
QUALIFY duration <= 1.5 * median(duration) OVER (PARTITION BY aircraft_id)
