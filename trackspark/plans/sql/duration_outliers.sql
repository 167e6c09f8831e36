SELECT aircraft_id, sample_index, reg_seq, entry_time, exit_time, duration,
       median(duration) OVER (PARTITION BY aircraft_id) AS median_duration
FROM enriched_blocks
QUALIFY duration > 1.5 * median_duration
