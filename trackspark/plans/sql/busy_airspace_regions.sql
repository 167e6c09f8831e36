WITH RECURSIVE busy AS (
    SELECT *, row_number() OVER (ORDER BY cell_lat, cell_lon) AS cell FROM traffic_density_grid WHERE n_aircraft >= 3
),
touching AS (
    SELECT a.cell, b.cell AS other
    FROM busy AS a JOIN busy AS b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
),
reached AS (
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING cell = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (cell) WHERE other > origin
)
SELECT busy.cell_lat, busy.cell_lon, least_cell.cell_lat AS region_lat, least_cell.cell_lon AS region_lon,
       count(*) OVER (PARTITION BY region) AS region_cells,
       sum(busy.n_fixes) OVER (PARTITION BY region)::BIGINT AS region_fixes
FROM busy
JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
JOIN busy AS least_cell ON least_cell.cell = region
