SELECT reports.aircraft_id, count(*) AS n_reports, count(kept.seq) AS n_rows,
       if(n_rows < 1000, 'too_few_rows', 'missing_date') AS reason
FROM reports LEFT JOIN dedup_reports AS kept ON kept.seq = reports.seq
WHERE reports.aircraft_id IS NOT NULL
GROUP BY reports.aircraft_id
HAVING n_rows < 1000 OR count(kept.report_date) = 0
