SELECT run_method, dataset_size, count(*) AS n_runs,
       sum(read_time) / nullif(sum(elapsed), 0) AS read_share,
       sum(process_time) / nullif(sum(elapsed), 0) AS process_share,
       sum(post_time) / nullif(sum(elapsed), 0) AS post_share,
       1 / nullif(read_share + post_share, 0) AS speedup_limit
FROM (SELECT *, read_time + process_time + post_time AS elapsed FROM standing_runs)
WHERE error_text IS NULL AND isfinite(elapsed) AND least(read_time, process_time, post_time) >= 0
GROUP BY run_method, dataset_size
