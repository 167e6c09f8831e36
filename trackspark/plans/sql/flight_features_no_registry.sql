SELECT *, 'UNKNOWN' AS icao24, 'UNKNOWN' AS icaoaircrafttype, 1::BIGINT AS type_code
FROM block_features
QUALIFY duration <= 1.5 * median(duration) OVER (PARTITION BY aircraft_id)
