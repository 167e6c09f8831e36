WITH based AS (
    SELECT aircraft_id, seq, day, clock,
           CASE WHEN count(day + clock) OVER track > 0 THEN 'timestamp'
                WHEN count(clock) OVER track > 0 THEN 'time_only'
                ELSE 'arrival' END AS order_basis
    FROM parsed_reports SEMI JOIN dedup_reports USING (seq)
    WINDOW track AS (PARTITION BY aircraft_id)
)
SELECT aircraft_id, row_number() OVER (PARTITION BY aircraft_id ORDER BY ts NULLS LAST, seq) - 1 AS point_index,
       seq, order_basis, ts
FROM (SELECT *, if(order_basis = 'timestamp', day, DATE '1970-01-01') + clock AS ts FROM based)
