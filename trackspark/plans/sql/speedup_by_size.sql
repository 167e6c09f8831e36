SELECT comparison_id, dataset_size, other.run_method, cpu.total_time AS baseline_time,
       other.total_time AS candidate_time, cpu.total_time / other.total_time AS speedup
FROM standing_runs AS cpu JOIN standing_runs AS other USING (comparison_id, dataset_size)
WHERE cpu.run_method = 'cpu' AND cpu.error_text IS NULL AND cpu.total_time > 0
  AND other.run_method <> 'cpu' AND other.error_text IS NULL AND other.total_time > 0
