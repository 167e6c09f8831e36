-- Fixes with the number of their leg.
SELECT * EXCLUDE (silence), count(*) FILTER (silence > 600e6) OVER (PARTITION BY aircraft_id ORDER BY ts) AS leg_index
FROM (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY aircraft_id ORDER BY ts) AS silence FROM valid_fixes
)
