-- The raw reports in arrival order.
SELECT * EXCLUDE (source_file) FROM position_reports
