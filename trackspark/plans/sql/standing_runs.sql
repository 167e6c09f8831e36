-- The latest run of each comparison, method and size, with a time that is finite or null.
SELECT DISTINCT comparison_id, lower(run_method) AS run_method, dataset_size, run_id, extracted_features, error_text,
       if(isfinite(total_time), total_time, NULL) AS total_time, read_time, process_time, post_time
FROM job_runs
WHERE comparison_id IS NOT NULL AND run_method IS NOT NULL AND dataset_size IS NOT NULL
QUALIFY run_id = max(run_id) OVER (PARTITION BY comparison_id, lower(run_method), dataset_size)
