"""DuckDB SQL equivalents of the queries in `volumes`."""

from linkvox.queries.common_sql import VOXELS_CTES, build_boxes_cte

_EXTENTS = "extents AS (SELECT volume_id, max(x) + 1 AS nx, max(y) + 1 AS ny, max(z) + 1 AS nz FROM image GROUP BY ALL)"

PACK_VOXEL_PLANES = f"""
WITH {VOXELS_CTES},
sized AS (
    SELECT *, max(x) OVER volume + 1 AS nx, max(y) OVER volume + 1 AS ny
    FROM image WINDOW volume AS (PARTITION BY volume_id)
),
planes AS (SELECT volume_id, z, nx, ny, map(list(y * nx + x), list(value)) AS present FROM sized GROUP BY ALL)
SELECT volume_id, z, nx, ny, z::BIGINT * nx * ny AS first_offset,
       unhex(array_to_string([printf('%02x', coalesce(present[place], 0)) FOR place IN range(nx * ny)], '')) AS pixels,
       (nx * ny - cardinality(present))::BIGINT AS missing
FROM planes"""

VOXEL_COVERAGE = f"""
WITH {VOXELS_CTES}, {_EXTENTS},
surplus AS (
    SELECT volume_id, count(*) - count(DISTINCT (source, x, y, z)) AS surplus_rows
    FROM (SELECT 1 AS source, * FROM image_voxels UNION ALL SELECT 2, * FROM distance_voxels) GROUP BY ALL
),
overlap AS (
    SELECT volume_id, count(i.value + d.value) AS matched, count(i.value) AS in_image, count(d.value) AS in_distances
    FROM image i FULL JOIN distances d USING (volume_id, x, y, z) GROUP BY ALL
)
SELECT volume_id, coalesce(matched, 0) AS matched, coalesce(in_image - matched, 0) AS image_only,
       coalesce(in_distances - matched, 0) AS distance_only,
       coalesce(nx::BIGINT * ny * nz - in_image, 0) AS image_holes, surplus_rows
FROM surplus LEFT JOIN overlap USING (volume_id) LEFT JOIN extents USING (volume_id)"""

TRAINING_YIELD = f"""
WITH {VOXELS_CTES}, {_EXTENTS},
placed AS (
    SELECT volume_id, box, d.value AS distance,
           x >= r AND x < nx - r AND y >= r AND y < ny - r AND z >= rz AND z < nz - rz AS fits
    FROM image JOIN extents USING (volume_id) LEFT JOIN distances d USING (volume_id, x, y, z),
         (VALUES ('3x3x3', 1, 1), ('21x21x7', 10, 3), ('43x43x15', 21, 7)) radii(box, r, rz)
)
SELECT volume_id, box, count(*) FILTER (fits) AS interior,
       count(*) FILTER (fits AND distance <= 1) AS foreground,
       count(*) FILTER (fits AND distance IN (2, 3)) AS unknown,
       count(*) FILTER (fits AND distance > 3) AS background,
       count(*) FILTER (fits AND distance IS NULL) AS unlabeled
FROM placed GROUP BY ALL"""

BRIGHTNESS_THRESHOLD_SWEEP = f"""
WITH {VOXELS_CTES}, labelled AS (SELECT image.value, label FROM image JOIN distances USING (volume_id, x, y, z))
SELECT threshold,
       count(*) FILTER (label = 1 AND value >= threshold) AS true_foreground,
       count(*) FILTER (label = 1 AND value < threshold) AS missed_foreground,
       count(*) FILTER (label = 0 AND value < threshold) AS true_background,
       count(*) FILTER (label = 0 AND value >= threshold) AS false_foreground
FROM range(257) thresholds(threshold) LEFT JOIN labelled ON true GROUP BY ALL"""

BRIGHTNESS_QUANTILES_APPROX = f"""
WITH {VOXELS_CTES},
classed AS (
    SELECT volume_id, i.value,
           CASE WHEN d.value IS NULL THEN 'unlabeled' WHEN label = 1 THEN 'foreground'
                WHEN label = 0 THEN 'background' ELSE 'unknown' END AS voxel_class
    FROM image i LEFT JOIN distances d USING (volume_id, x, y, z)
),
sorted AS (SELECT volume_id, voxel_class, list(value ORDER BY value) AS ascending FROM classed GROUP BY ALL)
SELECT volume_id, voxel_class, hundredths AS percent, len(ascending) AS voxels,
       ascending[(voxels * hundredths + 99) // 100] AS brightness
FROM sorted, (VALUES (5), (50), (95)) shares(hundredths)"""

NEIGHBORHOOD_CONTRAST = f"""
WITH {VOXELS_CTES}, {build_boxes_cte(21, 21, 7)}
SELECT volume_id, x, y, z, value, avg(neighbour) AS box_mean, stddev_pop(neighbour) AS box_std,
       max(neighbour) AS box_max, value > box_mean + 3 * box_std AS stands_out
FROM boxes GROUP BY volume_id, x, y, z, value"""

LINE_EVIDENCE = f"""
WITH {VOXELS_CTES},
steps AS (
    SELECT angle, step * step_x AS dx, step * step_y AS dy
    FROM (VALUES (0, 1, 0), (45, 1, 1), (90, 0, 1), (135, -1, 1)) a(angle, step_x, step_y), range(-3, 4) b(step)
),
wanted AS MATERIALIZED (SELECT *, x + dx AS at_x, y + dy AS at_y FROM image, steps),
lines AS MATERIALIZED (
    SELECT c.volume_id, c.x, c.y, c.z, angle, sum(n.value)::INT AS line_sum
    FROM wanted c JOIN image n ON n.volume_id = c.volume_id AND n.x = at_x AND n.y = at_y AND n.z = c.z
    GROUP BY ALL HAVING count(*) = 7
)
SELECT volume_id, x, y, z, a.angle, a.line_sum, b.line_sum AS cross_sum
FROM lines a JOIN lines b USING (volume_id, x, y, z) WHERE b.angle = (a.angle + 90) % 180
WINDOW voxel AS (PARTITION BY volume_id, x, y, z)
QUALIFY count(*) OVER voxel = 4 AND row_number() OVER (voxel ORDER BY a.line_sum DESC, a.angle) = 1"""

DEPTH_PROJECTION = f"""
WITH {VOXELS_CTES},
flat AS (
    SELECT volume_id, x, y, max(value) AS max_value, first(z ORDER BY value DESC, z) AS max_z, avg(value) AS mean_value
    FROM image GROUP BY ALL
),
marked AS (SELECT volume_id, x, y, bool_or(value <= 1) AS foreground FROM distances GROUP BY ALL)
FROM flat LEFT JOIN marked USING (volume_id, x, y)"""

DISTANCE_LABEL_AUDIT = f"""
WITH {VOXELS_CTES},
near_marks AS (
    SELECT volume_id, x + dx AS x, y + dy AS y, z + dz AS z, min(dx * dx + dy * dy + dz * dz) AS squared
    FROM distances, range(-3, 4) a(dx), range(-3, 4) b(dy), range(-3, 4) c(dz) WHERE value = 0 GROUP BY 1, 2, 3, 4
)
SELECT volume_id, x, y, z, value,
       CASE WHEN value <= 1 THEN 'foreground' WHEN value <= 3 THEN 'unknown' ELSE 'background' END AS stored_class,
       CASE WHEN squared <= 2 THEN 'foreground' WHEN squared <= 12 THEN 'unknown'
            ELSE 'background' END AS expected_class
FROM distances LEFT JOIN near_marks USING (volume_id, x, y, z) WHERE stored_class <> expected_class"""

CLASS_MEAN_NEIGHBORHOOD = f"""
WITH {VOXELS_CTES}, {build_boxes_cte(21, 21, 7)}
SELECT label, dx, dy, dz, count(*) AS records, avg(neighbour) AS mean_value
FROM boxes JOIN distances USING (volume_id, x, y, z) WHERE label IS NOT NULL GROUP BY ALL"""
