WITH by_tail AS (
    SELECT aircraft_id, count(*) AS n_rows,
           if(regexp_full_match(aircraft_id, '\d+'), TRY_CAST(aircraft_id AS BIGINT), NULL) AS number,
           if(number < 16777216, printf('%06x', number), NULL) AS address,
           string_agg(DISTINCT icaoaircrafttype, ',' ORDER BY icaoaircrafttype)
               FILTER (icaoaircrafttype != 'UNKNOWN') AS tail_types
    FROM flight_features
    GROUP BY aircraft_id
), by_address AS (
    SELECT lower(regexp_replace(icao24, '^[\t-\r ]+|[\t-\r ]+$', '', 'g')) AS address,
           string_agg(DISTINCT icaoaircrafttype, ',' ORDER BY icaoaircrafttype) AS address_types
    FROM aircraft_registry
    WHERE icaoaircrafttype != 'UNKNOWN'
    GROUP BY address
)
SELECT aircraft_id, address, n_rows, tail_types, address_types,
       CASE WHEN tail_types IS NULL AND address_types IS NULL THEN 'unlabelled'
            WHEN address_types IS NULL THEN 'tail_only'
            WHEN tail_types IS NULL THEN 'address_only'
            WHEN tail_types = address_types THEN 'agree'
            ELSE 'differ' END AS status
FROM by_tail LEFT JOIN by_address USING (address)
