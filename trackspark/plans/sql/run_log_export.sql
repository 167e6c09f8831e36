SELECT comparison_id, upper(run_method) AS run_method, dataset_size, run_id, coalesce(total_time, 0) AS total_time,
       if(total_time > 0, coalesce(extracted_features, 0) / total_time, 0) AS throughput,
       coalesce(extracted_features, 0) AS extracted_features
FROM standing_runs
WHERE error_text IS NULL
