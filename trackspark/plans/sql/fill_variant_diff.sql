SELECT coalesce(a.aircraft_id, b.aircraft_id) AS aircraft_id,
       coalesce(a.sample_index, b.sample_index) AS sample_index,
       coalesce(a.reg_seq, b.reg_seq) AS reg_seq,
       CASE WHEN b.aircraft_id IS NULL THEN 'linear_only'
            WHEN a.aircraft_id IS NULL THEN 'carry_only'
            ELSE 'both' END AS found_in,
       a.mean_speed AS linear_speed, b.mean_speed AS carry_speed,
       a.mean_changeofheading AS linear_heading_change, b.mean_changeofheading AS carry_heading_change,
       a.distance AS linear_distance, b.distance AS carry_distance
FROM flight_features AS a
FULL JOIN flight_features_carry_fill AS b
  ON a.aircraft_id = b.aircraft_id AND a.sample_index = b.sample_index AND a.reg_seq IS NOT DISTINCT FROM b.reg_seq
