-- For reports in the usual date and time formats.
WITH heard AS MATERIALIZED (
    SELECT split_part(source_file, '/', 1) AS receiver, ts
    FROM typed_reports JOIN position_reports USING (seq)
    WHERE ts IS NOT NULL
), silences AS (
    SELECT receiver, lag(ts) OVER (PARTITION BY receiver ORDER BY ts) AS silent_from, ts AS silent_until,
           date_diff('microsecond', silent_from, silent_until) / 1e6 AS duration
    FROM heard
    QUALIFY duration > 3600
)
SELECT s.*, count(h.ts) AS n_heard_elsewhere
FROM silences s LEFT JOIN heard h ON h.ts > silent_from AND h.ts < silent_until AND h.receiver != s.receiver
GROUP BY ALL
