"""DuckDB SQL equivalents of the queries in `voxel_steps`."""

from linkvox.queries.common_sql import (
    READINGS_CTE,
    VOXELS_CTES,
    build_boxes_cte,
    records,
)

PARSE_VOXEL_TEXT = f"WITH {READINGS_CTE} SELECT * EXCLUDE (sent_at) FROM readings"

VOXEL_INDEX = f"""
WITH {VOXELS_CTES}
SELECT volume_id, (z::BIGINT * (max(y) OVER volume + 1) + y) * (max(x) OVER volume + 1) + x AS place, x, y, z, value
FROM image WINDOW volume AS (PARTITION BY volume_id)"""

DROP_UNKNOWN_VOXELS = "SELECT DISTINCT * FROM distance_voxels WHERE value NOT IN (2, 3)"

INTERIOR_VOXELS = f"WITH {VOXELS_CTES}, {build_boxes_cte(21, 21, 7)} FROM candidates"

JOIN_LABELS_FEATURES = f"WITH {VOXELS_CTES}, {records(3, 3, 3)} FROM records"

ROTATE_NEIGHBORHOODS = f"""
WITH {VOXELS_CTES}, {build_boxes_cte(3, 3, 3)}
SELECT volume_id, x, y, z, label, unnest([0, 90, 180, 270]) AS rotation,
       unnest([
           list(neighbour ORDER BY dx, dy, dz), list(neighbour ORDER BY -dy, dx, dz),
           list(neighbour ORDER BY -dx, -dy, dz), list(neighbour ORDER BY dy, -dx, dz)
       ]) AS features
FROM boxes JOIN distances USING (volume_id, x, y, z) WHERE label IS NOT NULL GROUP BY volume_id, x, y, z, label"""

SORT_TRAINING_RECORDS = f"""
SELECT *, row_number() OVER (ORDER BY volume_id, x, y, z) AS position FROM ({JOIN_LABELS_FEATURES})"""

WRITE_TRAINING_SET = f"SELECT label, features FROM ({JOIN_LABELS_FEATURES})"

PAIR_STACKS = r"""
SELECT split_part(image.file_name, '_', 1)::BIGINT AS volume_id,
       image.file_name AS image_file, dist.file_name AS dist_file
FROM stack_files image JOIN stack_files dist ON dist.file_name = replace(image.file_name, '_image.', '_dist.')
WHERE regexp_full_match(image.file_name, '[1-9][0-9]{0,17}_image\.tiff')
"""
