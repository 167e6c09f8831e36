SELECT row_number() OVER (ORDER BY aircraft_id, sample_index, reg_seq) AS record_no, * EXCLUDE (reg_seq)
FROM flight_features
