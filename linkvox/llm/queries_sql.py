"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP = rf"""
WITH numbered AS (SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS text FROM documents),
split AS (
    SELECT number, doc_id, md5(text) AS version, unnest(string_split(text, chr(10))) AS line,
           unnest(string_split({_LOWER}, chr(10))) AS lowered,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM numbered
),
lines AS (SELECT *, regexp_replace(lowered, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS key FROM split),
frequent AS (
    SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT (doc_id, version)) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN frequent USING (key) GROUP BY number, doc_id
"""


def _similarity_groups_sql(width: int, percent: int) -> str:
    """Build an all-pairs query that groups documents at `percent`% Jaccard similarity on `width`-word shingles."""
    shingle = ", ".join(f"words[i + {offset}]" for offset in range(width))
    return rf"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all({_LOWER}, '[^\t-\r ]+') AS words FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT number,
           unnest(list_transform(range(1, greatest(len(words) + 2 - {width}, 2)),
                                 lambda i: concat_ws(' ', {shingle}))) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT number, count(*) AS size FROM shingles GROUP BY number),
common AS (
    SELECT a.number AS one, b.number AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.number = one JOIN sizes b ON b.number = other
    WHERE 100 * shared >= {percent} * (a.size + b.size - shared)
),
reach(number, reached) AS (
    SELECT number, number FROM worded UNION SELECT number, other FROM reach JOIN links ON reached = one
)
SELECT own.doc_id, coalesce(any_value(size), 0) AS n_shingles, min(far.doc_id) AS component_id, count(*) AS group_size
FROM worded own JOIN reach USING (number) LEFT JOIN sizes USING (number) JOIN worded far ON far.number = reached
GROUP BY own.number, own.doc_id
"""


JACCARD_GROUPS = _similarity_groups_sql(width=3, percent=90)

MINHASH_GROUPS = f"""
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept, group_size
FROM ({_similarity_groups_sql(width=2, percent=80)})
"""

EXACT_DEDUP = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY plain ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\t-\r ]+', ' ', 'g') AS plain FROM documents)
WINDOW same AS (PARTITION BY plain)
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS number, lang, regexp_extract_all(piece, '[^\t ]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex({_LOWER}, '[.,;:!?\n-\r]')) AS piece
          FROM documents)
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
runs AS (
    SELECT lang, [word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later,
                  lead(word, 4) OVER later] AS run
    FROM (SELECT number, lang, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM pieces)
    WINDOW later AS (PARTITION BY number ORDER BY place)
),
frequent AS MATERIALIZED (
    SELECT lang, array_to_string(run[:size], ' ') AS phrase, size, count(*) AS f
    FROM (SELECT *, unnest(range(1, list_count(run) + 1)) AS size FROM runs) GROUP BY ALL HAVING count(*) >= 100
),
cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k FROM frequent own
    WHERE NOT EXISTS (
        SELECT 1 FROM frequent longer WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
                                        AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
weakest AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN frequent rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
# Bitwise CRC-32 of the bytes of `word`, using the reflected polynomial 0xEDB88320.
_CRC32 = """xor(4294967295, list_reduce(
    flatten(list_transform(regexp_extract_all(hex(word), '..'),
                           lambda byte: list_transform(range(8), lambda place: ('0x' || byte)::BIGINT >> place))),
    lambda state, bit: xor(state >> 1, (xor(state, bit) & 1) * 3988292384), 4294967295))"""

IMPORTANCE_RESAMPLING = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS number, doc_id, text FROM documents),
words AS MATERIALIZED (
    SELECT number, unnest({_ALPHANUMERIC_WORDS}) AS word FROM numbered
    UNION ALL SELECT NULL, unnest({_ALPHANUMERIC_WORDS}) FROM benchmark
),
buckets AS MATERIALIZED (SELECT word, {_CRC32} % 10000 AS bucket FROM (SELECT DISTINCT word FROM words)),
counts AS (
    SELECT bucket, count(number)::DOUBLE AS s, (count(*) - count(number))::DOUBLE AS t
    FROM words JOIN buckets USING (word) GROUP BY bucket
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
),
weighted AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
           ('0x' || sha256(concat('2024:', doc_id))[:8])::BIGINT::DOUBLE AS h
    FROM numbered LEFT JOIN (words JOIN buckets USING (word) JOIN gains USING (bucket)) USING (number)
    GROUP BY number, doc_id
),
scored AS (SELECT *, weight + floor(-1000 * ln(-ln((h + 0.5) / 4294967296)))::BIGINT AS score FROM weighted),
placed AS (
    SELECT *, count(*) FILTER (n_features >= 20) OVER () // 10 AS quota,
           row_number() OVER (ORDER BY n_features >= 20 DESC, score DESC, doc_id NULLS LAST, n_features) AS place
    FROM scored
)
SELECT doc_id, n_features, weight, score, CASE WHEN place <= quota THEN place END AS rank FROM placed
"""
