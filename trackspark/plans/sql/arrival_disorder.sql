WITH arrivals AS (
    SELECT aircraft_id, ts, max(ts) OVER (PARTITION BY aircraft_id ORDER BY seq) AS newest
    FROM typed_reports SEMI JOIN dedup_reports USING (seq)
    WHERE ts IS NOT NULL
)
SELECT aircraft_id, count(*) AS n_timed, count(lateness) AS n_late,
       median(lateness) AS median_lateness, max(lateness) AS max_lateness
FROM (SELECT *, nullif(date_diff('microsecond', ts, newest) / 1e6, 0) AS lateness FROM arrivals)
GROUP BY aircraft_id
