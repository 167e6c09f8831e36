WITH RECURSIVE sent AS (
    SELECT DISTINCT aircraft_id, nullif(normalised, '') AS tail
    FROM reports LEFT JOIN normalised_tails ON written = tail
    WHERE aircraft_id IS NOT NULL
),
reached AS (
    SELECT aircraft_id, aircraft_id AS other FROM sent
    UNION
    SELECT reached.aircraft_id, onward.aircraft_id
    FROM reached JOIN sent ON sent.aircraft_id = other JOIN sent AS onward USING (tail)
),
members AS (SELECT aircraft_id, min(other) AS group_id FROM reached GROUP BY aircraft_id)
SELECT DISTINCT aircraft_id, group_id,
       count(DISTINCT aircraft_id) OVER (PARTITION BY group_id) AS n_ids,
       count(DISTINCT tail) OVER (PARTITION BY group_id) AS n_tails
FROM members JOIN sent USING (aircraft_id)
