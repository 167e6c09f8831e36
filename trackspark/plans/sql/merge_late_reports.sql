WITH arrivals AS (
    SELECT 'main' AS origin, seq AS origin_seq, * EXCLUDE (seq, source_file) FROM position_reports
    UNION ALL
    SELECT 'late', late_seq, * EXCLUDE (late_seq, source_file) FROM late_reports
)
SELECT *
FROM arrivals
WHERE aircraft_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY aircraft_id, report_time ORDER BY origin = 'late', origin_seq) = 1
