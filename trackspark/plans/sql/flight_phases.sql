WITH spans AS (
    SELECT aircraft_id, leg_index, ts, altitude, speed,
           last(altitude) OVER span - first(altitude) OVER span AS rise,
           epoch_us(last(ts) OVER span) - epoch_us(first(ts) OVER span) AS elapsed_us
    FROM leg_fixes
    WHERE altitude IS NOT NULL
    WINDOW span AS (
        PARTITION BY aircraft_id, leg_index ORDER BY epoch_us(ts) RANGE BETWEEN 30000000 PRECEDING AND 30000000 FOLLOWING
    )
), phased AS (
    SELECT *, CASE WHEN elapsed_us = 0 THEN 'unknown'
                   WHEN rise * 60e6 / elapsed_us > 300 THEN 'climb'
                   WHEN rise * 60e6 / elapsed_us < -300 THEN 'descent'
                   ELSE 'level' END AS phase
    FROM spans
), runs AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY aircraft_id, leg_index ORDER BY ts) AS phase_index
    FROM (SELECT *, phase != lag(phase) OVER (PARTITION BY aircraft_id, leg_index ORDER BY ts) AS changed FROM phased)
)
SELECT aircraft_id, leg_index, phase_index, phase, min(ts) AS start_time, max(ts) AS end_time, count(*) AS n_fixes,
       arg_min(altitude, ts) AS start_altitude, arg_max(altitude, ts) AS end_altitude, avg(speed) AS mean_speed
FROM runs
GROUP BY aircraft_id, leg_index, phase_index, phase
