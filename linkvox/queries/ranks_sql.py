"""DuckDB reference SQL for the queries in `ranks`."""

from linkvox.queries.common_sql import (
    CRAWL_CTES,
    DEGREES_CTE,
    LISTED_CTE,
    build_ranking_ctes,
    round_to_ten_digits,
)

_ORDER_BY_RANK = f"ORDER BY {round_to_ten_digits('rank')} DESC, page DESC"

PAGERANK = f"WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()} SELECT page, rank FROM ranks"

PAGERANK_RESUME = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()}
SELECT page, ranks4.rank AS saved_rank, ranks.rank AS rank, 4 AS resumed_after FROM ranks JOIN ranks4 USING (page)"""

RANK_ADJACENCY_FILES = f"""
WITH items AS (
    SELECT split_part(line, ':', 1) AS src, unnest(string_split(line[instr(line, ':') + 1:], ', ')) AS dst
    FROM adjacency_lines WHERE instr(line, ':') > 1
),
links AS MATERIALIZED (FROM items WHERE dst <> ''),
nodes AS MATERIALIZED (SELECT src AS page FROM items UNION SELECT dst FROM links),
{DEGREES_CTE}, {build_ranking_ctes()}
SELECT page, out_degree, rank FROM ranks JOIN degrees USING (page)"""

_ALL_ITERATION_RANKS = " UNION ALL ".join(
    f"SELECT {iteration} AS round, * FROM ranks{iteration}"
    for iteration in range(1, 11)
)

PAGERANK_ROUND_TRACE = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()}
SELECT round, max(used_mass) AS dangling_mass, sum(abs(rank - previous_rank)) AS total_change,
       max(rank) AS max_rank, sum(rank) AS rank_sum
FROM ({_ALL_ITERATION_RANKS}) GROUP BY round"""

_WARM_START_INIT = """
SELECT 0, page, 0.85, 1 / count(*) OVER (), coalesce(guess / nullif(sum(guess) OVER (), 0), 1 / count(*) OVER ())
FROM (
    SELECT page, coalesce(rank, (SELECT min(rank) FROM last_run)) AS guess FROM nodes LEFT JOIN last_run USING (page)
)"""

PAGERANK_WARM_START = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {LISTED_CTE},
last_run AS (FROM listed WHERE run_date = (SELECT max(run_date) FROM listed)),
{build_ranking_ctes(start=_WARM_START_INIT)}
SELECT page, ranks0.rank AS start_rank, ranks.rank AS rank FROM ranks JOIN ranks0 USING (page)"""

_TOPIC_INIT = """
SELECT topic, page, 0.85, list_contains(pages, page)::INT / len(pages) AS teleport, teleport
FROM nodes, (SELECT topic, list(DISTINCT page) AS pages FROM topic_pages JOIN nodes USING (page) GROUP BY topic)
WHERE topic IS NOT NULL"""

PAGERANK_BY_TOPIC = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes(start=_TOPIC_INIT)} SELECT surfer AS topic, page, rank FROM ranks"""

_DAMPING_INIT = """
SELECT hundredths, page, hundredths / 100, 1 / count(*) OVER (PARTITION BY hundredths) AS teleport, teleport
FROM nodes, (VALUES (50), (70), (85), (95)) dampings(hundredths)"""

PAGERANK_DAMPING_SWEEP = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes(start=_DAMPING_INIT)}
SELECT surfer AS damping_percent, row_number() OVER (PARTITION BY surfer {_ORDER_BY_RANK}) AS position, page, rank
FROM ranks QUALIFY position <= 100"""

RANK_CONTRIBUTORS = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()},
passed AS (
    SELECT dst, src, rank / out_degree AS contribution FROM ranks JOIN degrees USING (page) JOIN links ON src = page
)
SELECT dst AS page,
       row_number() OVER (PARTITION BY dst ORDER BY {round_to_ten_digits("contribution")} DESC, src DESC) AS position,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM passed QUALIFY position <= 3"""

MOST_REFERENCED_PAGES = f"""
WITH {CRAWL_CTES}, {DEGREES_CTE}, {build_ranking_ctes()}
SELECT row_number() OVER (ORDER BY in_degree DESC, page DESC) AS position, page, in_degree, rank,
       row_number() OVER ({_ORDER_BY_RANK}) AS rank_position
FROM ranks JOIN degrees USING (page) QUALIFY position <= 100"""

_HITS_ITERATIONS = ",".join(f"""
authorities{iteration} AS MATERIALIZED (
    SELECT dst AS page, sum(hub) / sum(sum(hub)) OVER () AS authority
    FROM links JOIN hubs{iteration - 1} ON src = page GROUP BY dst
),
hubs{iteration} AS MATERIALIZED (
    SELECT src AS page, sum(authority) / sum(sum(authority)) OVER () AS hub
    FROM links JOIN authorities{iteration} ON dst = page GROUP BY src
)""" for iteration in range(1, 11))

HUBS_AND_AUTHORITIES = f"""
WITH {CRAWL_CTES}, hubs0 AS (SELECT page, 1::DOUBLE AS hub FROM nodes), {_HITS_ITERATIONS}
SELECT page, coalesce(hub, 0) AS hub, coalesce(authority, 0) AS authority
FROM nodes LEFT JOIN hubs10 USING (page) LEFT JOIN authorities10 USING (page)"""

TOP_PAGES_FROM_LISTINGS = f"WITH {LISTED_CTE} SELECT run_date, position, page, rank FROM listed WHERE position <= 100"

RANK_FULL_ORDERING = f"""
WITH {LISTED_CTE}
SELECT *, sum(rank) OVER (run ORDER BY position) / nullif(sum(rank) OVER run, 0) AS cumulative_share
FROM listed WINDOW run AS (PARTITION BY run_date)"""

RANK_MOVERS = f"""
WITH {LISTED_CTE},
runs AS (SELECT run_date AS later, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM listed GROUP BY run_date),
involved AS (
    SELECT DISTINCT later, earlier, page FROM runs JOIN listed ON run_date IN (later, earlier)
    WHERE earlier IS NOT NULL AND position <= 100
)
SELECT later AS run_date, i.page, o.position AS old_position, n.position AS new_position,
       CASE WHEN coalesce(o.position > 100, true) THEN 'entered'
            WHEN coalesce(n.position > 100, true) THEN 'left' ELSE 'stayed' END AS change
FROM involved i
LEFT JOIN listed o ON o.run_date = earlier AND o.page = i.page
LEFT JOIN listed n ON n.run_date = later AND n.page = i.page"""
