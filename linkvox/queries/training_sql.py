"""DuckDB reference SQL for the queries in `training`."""

from linkvox.queries.common_sql import (
    READINGS_CTE,
    VOXELS_CTES,
    build_boxes_cte,
    records,
)

TRAINING_SET_FROM_VOXELS = f"WITH {VOXELS_CTES}, {records(5, 5, 3)} FROM records"

TRAINING_SET_ROTATED = f"""
WITH {VOXELS_CTES}, {build_boxes_cte(21, 21, 7)}
SELECT volume_id, x, y, z, label, unnest([0, 90, 180, 270]) AS rotation,
       unnest([
           sum((1544 + 147 * dx + 7 * dy + dz) * neighbour), sum((1544 - 147 * dy + 7 * dx + dz) * neighbour),
           sum((1544 - 147 * dx - 7 * dy + dz) * neighbour), sum((1544 + 147 * dy - 7 * dx + dz) * neighbour)
       ]::BIGINT[]) AS checksum
FROM boxes JOIN distances USING (volume_id, x, y, z) WHERE label IS NOT NULL GROUP BY volume_id, x, y, z, label"""

TRAINING_TEXT_EXPORT = f"""
WITH {VOXELS_CTES}, {records(3, 3, 3)}
SELECT row_number() OVER (ORDER BY volume_id, x, y, z) AS position,
       label || ',' || array_to_string(features, ',') AS line
FROM records"""

TRAINING_TEXT_LEGACY = f"""
WITH {READINGS_CTE},
image AS (FROM winners WHERE kind = 'image'),
distances AS (SELECT *, (value > 1)::INT AS label FROM winners WHERE kind = 'dist'),
{records(3, 3, 3)}
SELECT volume_id, concat_ws(',', x, y, z) AS coordinate,
       row_number() OVER (PARTITION BY volume_id ORDER BY coordinate) AS position, label, features
FROM records"""

MERGE_VOXEL_TEXT = f"WITH {READINGS_CTE} FROM winners"

VOXEL_NEIGHBORHOODS = f"""
WITH {VOXELS_CTES}, {build_boxes_cte(21, 21, 7)}
SELECT volume_id, x, y, z, count(*) AS vector_size, value AS middle_value, sum(place * neighbour)::BIGINT AS checksum
FROM boxes GROUP BY ALL"""

LABEL_VOXELS = f"WITH {VOXELS_CTES} SELECT volume_id, x, y, z, label FROM distances WHERE label IS NOT NULL"
