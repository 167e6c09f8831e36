SELECT *
FROM enriched_blocks
QUALIFY duration <= 1.5 * median(duration) OVER (PARTITION BY aircraft_id)
