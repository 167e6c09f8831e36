-- The raw reports that are not dated before 22 February 2024.
SELECT * EXCLUDE (source_file, iso_date)
FROM (SELECT *, regexp_replace(report_date, '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2') AS iso_date FROM position_reports)
WHERE (regexp_full_match(iso_date, '\d{4}-\d\d-\d\d') AND iso_date >= '0001'
       AND TRY_CAST(iso_date AS DATE) < DATE '2024-02-22') IS NOT TRUE
