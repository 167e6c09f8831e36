SELECT aircraft_id, count(*) AS n_reports,
       count(DISTINCT [report_time]) AS n_times,
       count(DISTINCT [report_date, report_time]) AS n_dated_times,
       n_dated_times - n_times AS n_lost,
       n_times < 1000 AND n_dated_times >= 1000 AS falls_short
FROM reports
WHERE aircraft_id IS NOT NULL
GROUP BY aircraft_id
HAVING n_lost > 0
