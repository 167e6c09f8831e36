SELECT comparison_id, count(DISTINCT dataset_size) AS datasets_tested, count(speedup) AS n_speedups,
       avg(speedup) AS average_speedup, max(speedup) AS max_speedup, min(speedup) AS min_speedup
FROM standing_runs LEFT JOIN speedup_by_size USING (comparison_id, dataset_size, run_method)
WHERE run_method IN ('cpu', 'gpu')
GROUP BY comparison_id
