WITH sizes AS (
    SELECT aircraft_id, count(*) AS n_reports, min(seq) AS first_seq, max(seq) AS last_seq,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM typed_reports SEMI JOIN dedup_reports USING (seq)
    GROUP BY aircraft_id
)
SELECT sizes.*, count(sample_index) AS n_blocks, sum(distance) AS total_distance
FROM sizes LEFT JOIN block_features USING (aircraft_id)
GROUP BY ALL
