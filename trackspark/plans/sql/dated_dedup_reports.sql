-- The first report for each aircraft, date and clock time.
SELECT *
FROM reports
WHERE aircraft_id IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY aircraft_id, report_date, report_time)
