"""DuckDB reference SQL for the queries in `graphs`."""

from linkvox.queries.common_sql import CRAWL_CTES, DEGREES_CTE

EXPORT_ADJACENCY_TEXT = f"""
WITH {CRAWL_CTES}
SELECT page, count(dst) AS out_degree, page || ':' || coalesce(string_agg(dst, ', ' ORDER BY dst), '') AS line
FROM nodes LEFT JOIN links ON src = page GROUP BY page"""

ORPHAN_PAGES = f"WITH {CRAWL_CTES}, {DEGREES_CTE} SELECT page, out_degree FROM degrees WHERE in_degree = 0"

GRAPH_SUMMARY = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}
SELECT (SELECT count(*) FROM page_links) AS input_rows,
       (SELECT count(*) FROM page_links WHERE src IS NULL OR dst IS NULL) AS null_rows,
       (SELECT count(*) FROM page_links WHERE src = dst) AS self_rows,
       count(*) AS nodes,
       (SELECT count(*) FROM links) AS links,
       count(*) FILTER (out_degree = 0) AS dangling,
       count(*) FILTER (in_degree = 0) AS orphans,
       count(*) FILTER (out_degree = 0 AND in_degree = 0) AS isolated,
       (SELECT count(*) FROM links a JOIN links b ON a.src = b.dst AND a.dst = b.src AND a.src < a.dst) AS mutual_pairs,
       coalesce(max(in_degree), 0) AS max_in_degree,
       coalesce(max(out_degree), 0) AS max_out_degree
FROM degrees"""

DEGREE_DISTRIBUTION = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}
SELECT direction, degree, count(*) AS pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)::BIGINT AS pages_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
GROUP BY direction, degree"""

RELATED_PAGES = f"""
WITH {CRAWL_CTES}
SELECT a.dst AS page, row_number() OVER (PARTITION BY a.dst ORDER BY count(*) DESC, b.dst DESC) AS position,
       b.dst AS related, count(*) AS shared
FROM links a JOIN links b ON a.src = b.src AND a.dst <> b.dst
GROUP BY a.dst, b.dst HAVING count(*) >= 2 QUALIFY position <= 5"""

LINK_TRIANGLES = f"""
WITH {CRAWL_CTES}, ties AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
closed AS (
    SELECT a.src AS page, count(*) // 2 AS triangles
    FROM ties a JOIN ties b ON b.src = a.dst JOIN ties c ON c.src = b.dst AND c.dst = a.src GROUP BY a.src
),
counted AS (SELECT page, count(dst) AS neighbors FROM nodes LEFT JOIN ties ON src = page GROUP BY page)
SELECT page, neighbors, coalesce(triangles, 0) AS triangles,
       coalesce(2 * closed.triangles / (neighbors * (neighbors - 1)), 0.0) AS clustering
FROM counted LEFT JOIN closed USING (page)"""
