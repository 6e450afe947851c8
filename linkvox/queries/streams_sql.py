"""DuckDB reference SQL for the final results of the queries in `streams`."""

from linkvox.queries.common_sql import READINGS_CTE
from linkvox.queries.link_steps_sql import TOP_PAGES

STREAM_DAILY_TOP_TARGETS = """
WITH daily AS (
    SELECT make_timestamp(epoch_us(seen_at))::DATE AS day, dst AS page, count(DISTINCT src) AS sources
    FROM page_links WHERE src <> dst AND seen_at IS NOT NULL GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY sources DESC, page DESC) AS position, page, sources
FROM daily QUALIFY position <= 10"""

STREAM_RANK_REFRESH = TOP_PAGES

STREAM_STACK_PAIRING = r"""
WITH arrivals AS (
    SELECT TRY_CAST(split_part(file_name, '_', 1) AS BIGINT) AS volume_id,
           max(epoch_us(modified_at) // 1000000) FILTER (file_name LIKE '%image%') AS image,
           max(epoch_us(modified_at) // 1000000) FILTER (file_name LIKE '%dist%') AS dist
    FROM stack_files WHERE regexp_full_match(file_name, '[1-9][0-9]{0,17}_(image|dist)\.tiff') GROUP BY ALL
)
SELECT volume_id, dist - image AS lag_seconds,
       CASE WHEN dist IS NULL THEN 'image_only' WHEN image IS NULL THEN 'dist_only'
            WHEN abs(dist - image) <= 172800 THEN 'paired' ELSE 'slow' END AS status
FROM arrivals"""

STREAM_LABELED_VOXELS = f"""
WITH {READINGS_CTE}
SELECT volume_id, x, y, z, i.value AS brightness, (d.value <= 1)::INT AS label
FROM winners i JOIN winners d USING (volume_id, x, y, z)
WHERE i.kind = 'image' AND d.kind = 'dist' AND d.value NOT IN (2, 3)"""
