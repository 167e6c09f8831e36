WITH pairs AS (
    SELECT comparison_id, dataset_size, cpu.total_time AS cpu_time, other.total_time AS parallel_time,
           cpu.extracted_features AS cpu_rows, other.extracted_features AS parallel_rows,
           if(parallel_time > 0, cpu_time / parallel_time, NULL)::VARCHAR::DECIMAL(34, 20) * 100 AS hundredths
    FROM standing_runs AS cpu JOIN standing_runs AS other USING (comparison_id, dataset_size)
    WHERE cpu.run_method = 'cpu' AND cpu.error_text IS NULL
      AND other.run_method = 'cpu_parallel' AND other.error_text IS NULL
)
SELECT * EXCLUDE (hundredths),
       if(abs(hundredths) % 2 = 0.5, trunc(hundredths), round(hundredths))::DOUBLE / 100 AS speedup
FROM pairs
