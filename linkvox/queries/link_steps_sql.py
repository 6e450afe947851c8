"""DuckDB reference SQL for the queries in `link_steps`."""

from linkvox.queries.common_sql import (
    CRAWL_CTES,
    DEGREES_CTE,
    LISTED_CTE,
    build_ranking_ctes,
    round_to_ten_digits,
)

SPLIT_PAGE_RECORD = """
SELECT line_id, split_part(line, ':', 1) AS page, line[instr(line, ':') + 1:] AS html
FROM dump_lines WHERE contains(line, ':')"""

FILTER_PAGE_NAMES = (
    f"FROM ({SPLIT_PAGE_RECORD}) WHERE page <> '' AND NOT contains(page, '~')"
)

ESCAPE_AMPERSANDS = f"SELECT line_id, page, replace(html, '&', '&amp;') AS html FROM ({FILTER_PAGE_NAMES})"

PARSE_ADJACENCY_TEXT = """
SELECT line_id, split_part(line, ':', 1) AS page,
       list_filter(string_split(line[instr(line, ':') + 1:], ', '), lambda item: item <> '') AS links
FROM adjacency_lines WHERE instr(line, ':') > 1"""

FORMAT_ADJACENCY_TEXT = f"""
SELECT line_id, page, concat(page, ':', array_to_string(links, ', ')) AS line FROM ({PARSE_ADJACENCY_TEXT})"""

DROP_SELF_LINKS = """
SELECT coalesce(p.src, p.dst) AS src, CASE WHEN p.src <> p.dst THEN p.dst END AS dst
FROM page_links p WHERE p.src IS NOT NULL OR p.dst IS NOT NULL"""

DISTINCT_LINKS = f"WITH {CRAWL_CTES} FROM links"

ALL_NODES = f"WITH {CRAWL_CTES} FROM nodes"

NODE_COUNT = f"WITH {CRAWL_CTES} SELECT count(*) AS nodes FROM nodes"

ADJACENCY_LISTS = f"""
WITH {CRAWL_CTES}
SELECT page, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS links, count(dst) AS out_degree
FROM nodes LEFT JOIN links ON src = page GROUP BY page"""

DANGLING_NODES = (
    f"WITH {CRAWL_CTES} SELECT page FROM nodes ANTI JOIN links ON src = page"
)

NO_INLINK_NODES = (
    f"WITH {CRAWL_CTES} SELECT page FROM nodes ANTI JOIN links ON dst = page"
)

INIT_RANKS = f"WITH {CRAWL_CTES}, {build_ranking_ctes(0)} SELECT page, rank FROM ranks"

DANGLING_MASS = f"""
WITH {CRAWL_CTES}, {build_ranking_ctes(0)} SELECT coalesce(sum(rank), 0) AS mass FROM ranks ANTI JOIN links ON src = page"""

JOIN_RANKS = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes(0)}
SELECT src, dst, out_degree, rank FROM ranks JOIN degrees USING (page) JOIN links ON src = page"""

LINK_CONTRIBUTIONS = (
    f"SELECT src, dst, rank / out_degree AS contribution FROM ({JOIN_RANKS})"
)

SUM_CONTRIBUTIONS = f"SELECT dst AS page, sum(contribution) AS incoming FROM ({LINK_CONTRIBUTIONS}) GROUP BY dst"

COMPLETE_CONTRIBUTIONS = (
    f"({SUM_CONTRIBUTIONS}) UNION ALL SELECT page, 0 FROM ({NO_INLINK_NODES})"
)

RANK_UPDATE = f"WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes(1)} SELECT page, rank FROM ranks"

TOP_PAGES = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()}
SELECT row_number() OVER (ORDER BY {round_to_ten_digits("rank")} DESC, page DESC) AS position, page, rank
FROM ranks QUALIFY position <= 100"""

WRITE_RANKS = f"""
WITH {LISTED_CTE}
SELECT position, page, rank FROM listed WHERE run_date = (SELECT max(run_date) FROM listed) AND position <= 100"""
