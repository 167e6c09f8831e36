WITH turns AS (
    SELECT aircraft_id, leg_index, ts,
           heading - lag(heading IGNORE NULLS) OVER (PARTITION BY aircraft_id, leg_index ORDER BY ts) AS change,
           coalesce(change - 360 * floor((change + 180) / 360), 0) AS turn
    FROM leg_fixes
)
SELECT aircraft_id, leg_index, sum(turn) AS net_turn, sum(abs(turn)) AS total_turn,
       max(turned) - min(turned) AS swept_angle, floor(round(swept_angle, 9) / 360)::BIGINT AS full_circles
FROM (SELECT *, sum(turn) OVER (PARTITION BY aircraft_id, leg_index ORDER BY ts) AS turned FROM turns)
GROUP BY aircraft_id, leg_index
