-- The raw reports followed by the late delivery.
SELECT row_number() OVER (ORDER BY delivery, seq) AS seq, * EXCLUDE (delivery, seq, source_file)
FROM (SELECT 0 AS delivery, * FROM position_reports UNION ALL SELECT 1, * FROM late_reports)
