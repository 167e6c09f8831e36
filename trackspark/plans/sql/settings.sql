-- The standard settings of a feature run.
SELECT 1000 AS min_rows, 100 AS sample_size
