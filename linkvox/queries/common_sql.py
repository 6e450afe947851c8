"""DuckDB common table expressions (CTEs) shared by the SQL modules."""

# Defines `nodes(page)` and `links(src, dst)` from the crawl.
CRAWL_CTES = """
nodes AS MATERIALIZED (
    SELECT DISTINCT page FROM (SELECT unnest([src, dst]) AS page FROM page_links) WHERE page IS NOT NULL
),
links AS MATERIALIZED (SELECT DISTINCT src, dst FROM page_links WHERE src <> dst)"""

# Defines `degrees(page, out_degree, in_degree)` from `nodes` and `links`.
DEGREES_CTE = """
degrees AS MATERIALIZED (
    SELECT page,
           (SELECT count(*) FROM links WHERE src = page) AS out_degree,
           (SELECT count(*) FROM links WHERE dst = page) AS in_degree
    FROM nodes
)"""

# Defines `listed(run_date, page, rank, position)` from the saved listings.
LISTED_CTE = r"""
listed AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_date ORDER BY rank DESC, page DESC) AS position
    FROM (
        SELECT run_date, parts.page AS page, max(parts.rank::DOUBLE) AS rank
        FROM (
            SELECT run_date, regexp_extract(line, '^\((\d+\.\d+(?:E-\d+)?),(.+)\)$', ['rank', 'page']) AS parts
            FROM rank_lines
        )
        WHERE parts.page <> ''
        GROUP BY ALL
    )
)"""

# Defines `image` and `distances`: deduplicated non-null voxels. `distances` also has a `label` column.
VOXELS_CTES = """
image AS MATERIALIZED (SELECT DISTINCT * FROM image_voxels WHERE value IS NOT NULL),
distances AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN value <= 1 THEN 1 WHEN value > 3 THEN 0 END AS label
    FROM distance_voxels WHERE value IS NOT NULL
)"""

# Defines `readings` (parsed valid lines of voxel text) and `winners` (the latest reading per voxel and kind).
READINGS_CTE = """
readings AS MATERIALIZED (
    SELECT volume_id, kind, fields[1] AS x, fields[2] AS y, fields[3] AS z, fields[4] AS value, sent_at
    FROM (SELECT *, TRY_CAST(regexp_split_to_array(line, '[,:]') AS INT[]) AS fields FROM voxel_lines)
    WHERE kind IN ('image', 'dist') AND fields[4] <= 255
      AND regexp_full_match(line, '[0-9]{1,9},[0-9]{1,9},[0-9]{1,9}:[0-9]{1,9}')
),
winners AS MATERIALIZED (
    SELECT * EXCLUDE (sent_at) FROM readings
    QUALIFY row_number() OVER (PARTITION BY volume_id, kind, x, y, z ORDER BY sent_at DESC, value DESC) = 1
)"""

UNIFORM_START = (
    "SELECT 0, page, 0.85, 1 / count(*) OVER (), 1 / count(*) OVER () FROM nodes"
)


def round_to_ten_digits(expr: str) -> str:
    """Return SQL that rounds `expr` to ten significant digits."""
    return f"printf('%.9e', {expr})::DOUBLE"


def build_ranking_ctes(iterations: int = 10, start: str = UNIFORM_START) -> str:
    """Build the PageRank CTEs `ranks0` to `ranks<iterations>` from `degrees` and `links`; `ranks` aliases the last.

    `start` selects the initial `(surfer, page, damping, teleport, rank)` for every ranking spec (`surfer`) and node.
    """
    ctes = [f"ranks0(surfer, page, damping, teleport, rank) AS MATERIALIZED ({start})"]
    for iteration in range(1, iterations + 1):
        ctes.append(f"""
ranks{iteration} AS MATERIALIZED (
    WITH previous AS (FROM ranks{iteration - 1} JOIN degrees USING (page)),
    dangling AS (SELECT surfer, sum(rank * (out_degree = 0)::INT) AS mass FROM previous GROUP BY ALL),
    incoming AS (
        SELECT surfer, dst AS page, sum(rank / out_degree) AS total FROM previous JOIN links ON src = page GROUP BY 1, 2
    )
    SELECT surfer, page, damping, teleport, mass AS used_mass, rank AS previous_rank,
           (1 - damping) * teleport + damping * (mass * teleport + coalesce(total, 0)) AS rank
    FROM previous JOIN dangling USING (surfer) LEFT JOIN incoming USING (surfer, page)
)""")
    return ",".join([*ctes, f"\nranks AS (FROM ranks{iterations})"])


def build_boxes_cte(x: int, y: int, z: int) -> str:
    """Build the `boxes` CTE: one row per `neighbour` at `(dx, dy, dz)` of each `image` voxel with a complete box."""
    return f"""
offsets AS (
    SELECT dx::INT AS dx, dy::INT AS dy, dz::INT AS dz, row_number() OVER (ORDER BY dx, dy, dz) AS place
    FROM generate_series({-(x // 2)}, {x // 2}) a(dx),
         generate_series({-(y // 2)}, {y // 2}) b(dy),
         generate_series({-(z // 2)}, {z // 2}) c(dz)
),
candidates AS (
    FROM image
    WINDOW volume AS (PARTITION BY volume_id)
    QUALIFY x BETWEEN {x // 2} AND max(x) OVER volume - {x // 2}
        AND y BETWEEN {y // 2} AND max(y) OVER volume - {y // 2}
        AND z BETWEEN {z // 2} AND max(z) OVER volume - {z // 2}
),
wanted AS MATERIALIZED (SELECT *, x + dx AS at_x, y + dy AS at_y, z + dz AS at_z FROM candidates, offsets),
reached AS MATERIALIZED (
    FROM wanted JOIN (SELECT volume_id, x AS at_x, y AS at_y, z AS at_z, value AS neighbour FROM image)
    USING (volume_id, at_x, at_y, at_z)
),
complete AS MATERIALIZED (SELECT volume_id, x, y, z FROM reached GROUP BY ALL HAVING count(*) = {x * y * z}),
boxes AS (FROM reached JOIN complete USING (volume_id, x, y, z))"""


def records(x: int, y: int, z: int) -> str:
    """Build the `records(volume_id, x, y, z, label, features)` CTE from `image` and `distances`."""
    return f"""{build_boxes_cte(x, y, z)},
records AS (
    SELECT volume_id, x, y, z, label, list(neighbour ORDER BY place) AS features
    FROM boxes JOIN distances USING (volume_id, x, y, z) WHERE label IS NOT NULL GROUP BY ALL
)"""
