-- The feature table as it is kept up to date, without type codes.
SELECT * EXCLUDE (type_code) FROM flight_features
