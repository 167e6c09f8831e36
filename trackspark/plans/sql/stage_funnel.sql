SELECT 1 AS stage_no, 'raw' AS stage, count(*) AS n_rows, count(DISTINCT aircraft_id) AS n_aircraft FROM reports
UNION ALL SELECT 2, 'with_id', count(aircraft_id), count(DISTINCT aircraft_id) FROM reports
UNION ALL SELECT 3, 'deduplicated', count(*), count(DISTINCT aircraft_id) FROM dedup_reports
UNION ALL SELECT 4, 'cleaned', count(*), count(DISTINCT aircraft_id) FROM clean_tracks
UNION ALL SELECT 5, 'blocks', count(*), count(DISTINCT aircraft_id) FROM block_features
UNION ALL SELECT 6, 'enriched', count(*), count(DISTINCT aircraft_id) FROM enriched_blocks
UNION ALL SELECT 7, 'kept', count(*), count(DISTINCT aircraft_id) FROM flight_features
