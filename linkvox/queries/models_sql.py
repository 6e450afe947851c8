"""DuckDB reference SQL for the queries in `models`."""

from linkvox.queries.common_sql import VOXELS_CTES

BRIGHTNESS_THRESHOLD_MODEL = f"""
WITH {VOXELS_CTES},
outcomes AS MATERIALIZED (
    SELECT (volume_id % 3 + 3) % 3 AS fold, threshold,
           count(*) FILTER (label = 1) AS foreground,
           count(*) FILTER (label = 0) AS background,
           count(*) FILTER (label = 1 AND image.value >= threshold) AS true_foreground,
           count(*) FILTER (label = 0 AND image.value < threshold) AS true_background
    FROM image JOIN distances USING (volume_id, x, y, z), range(257) thresholds(threshold)
    WHERE label IS NOT NULL GROUP BY ALL
),
learnt AS (
    SELECT own.fold, threshold
    FROM outcomes own JOIN outcomes rest USING (threshold) WHERE own.fold <> rest.fold
    GROUP BY own.fold, threshold HAVING sum(rest.foreground) > 0 AND sum(rest.background) > 0
    QUALIFY row_number() OVER (
        PARTITION BY own.fold
        ORDER BY sum(rest.true_foreground) * sum(rest.background)
                 + sum(rest.true_background) * sum(rest.foreground) DESC,
                 threshold
    ) = 1
)
FROM outcomes JOIN learnt USING (fold, threshold)"""
