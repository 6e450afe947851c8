"""Test the corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from linkvox.llm import queries, queries_sql
from linkvox.llm.__main__ import main
from linkvox.llm.encoders import TokenizerFile
from linkvox.llm.html_extraction import extract_page_text
from linkvox.llm.tables import BYTE_TOKENIZER, PIECE_MODEL, SCHEMAS
from tests.llm.corpus import edge_case_rows, generate_text
from tests.llm.plain import naive_pii_spans
from tests.support.built_tables import arrow_table
from tests.support.compare import assert_same_rows, collect_rows

SAMPLE_SCALE_FACTOR = "sf0.01"
_SAMPLES_TYPE = "array<struct<ids:array<int>,log_probability:double,inclusion_score:double,round_trip:boolean>>"
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: f"doc_id bigint, lang string, source string, n_chars bigint, samples {_SAMPLES_TYPE}",
    queries.jaccard_groups: "doc_id bigint, n_shingles bigint, component_id bigint, group_size bigint",
    queries.decontamination: "doc_id bigint, contaminated boolean, item_ids array<bigint>, overlap double, "
    "cosine double",
    queries.exact_dedup: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    queries.line_dedup: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    queries.language_id: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.sampled_pieces: f"doc_id bigint, samples {_SAMPLES_TYPE}, round_trip boolean",
    queries.html_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, n_chunks bigint",
    queries.quality_grades: "doc_id bigint, selected boolean, expected_grade double, tail_probability double, "
    "held_out boolean",
    queries.personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
    "base_sha256 string, spans string, scores array<double>",
    queries.phrase_collocations: "lang string, rank bigint, phrase string, a bigint, l bigint, r bigint, n bigint, "
    "score bigint",
    queries.minhash_groups: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean, group_size bigint",
    queries.importance_resampling: "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint",
}


def edge_case_tables() -> dict[str, list[tuple]]:
    texts = edge_case_rows() + [
        (100 + i, f"Shared line\n{generate_text(i, 30)}") for i in range(10)
    ]
    return {
        "documents": [
            (*row, ["north", None][i % 2], None, None) for i, row in enumerate(texts)
        ],
        "labels": [
            (7, 1, 0),
            (7, 1, 0),
            (6, 0, 0),
            (10, 0, 1),
            (1, 0, 0),
            (None, 1, 0),
            (4, None, 0),
            (999, 1, 1),
        ],
        "benchmark": [(1, generate_text(3, 30)), (2, None)],
        "pages": [
            (1, None, None),
            (None, "u", ""),
            *[(2, "u", "<article><h1>A &amp; B</h1></article>")] * 2,
        ],
    }


@pytest.fixture(scope="module", params=[SAMPLE_SCALE_FACTOR, "odd", "empty"])
def folder(request, tmp_path_factory) -> Path:
    if request.param == SAMPLE_SCALE_FACTOR:
        return request.getfixturevalue("data_dir") / SAMPLE_SCALE_FACTOR
    tables_dir = tmp_path_factory.mktemp(request.param)
    rows_by_table = edge_case_tables() if request.param == "odd" else {}
    for name, schema in {
        **SCHEMAS,
        "pages": "page_id long, url string, html string",
    }.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])),
            tables_dir / f"{name}.parquet",
        )
    return tables_dir


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a lookup from query to rows. Queries run concurrently, as each leaves most cores idle on small tables."""

    def run_query(query):
        df = query(spark, str(folder))
        assert (
            ", ".join(map(" ".join, df.dtypes)) == EXPECTED_SCHEMAS[query]
            and df.sparkSession is spark
        )
        return collect_rows(df)

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in EXPECTED_SCHEMAS}
    return lambda query: futures[query].result()


@cache
def table(folder: Path, name: str) -> list[tuple]:
    return collect_rows(pq.read_table(folder / f"{name}.parquet"))


def texts(folder: Path) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text, *_ in table(folder, "documents")]


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name[0].isupper()]
)
def test_results_match_reference_sql(result, folder, name):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.register(table_name, pq.read_table(folder / f"{table_name}.parquet"))
    assert_same_rows(
        result(getattr(queries, name)),
        connection.sql(getattr(queries_sql, name.upper())).fetchall(),
    )


def test_language_id_is_accurate_on_held_out_documents(result, folder):
    rows = result(queries.language_id)
    expected_split = [
        (doc_id, doc_id is not None and crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, _ in texts(folder)
    ]
    assert_same_rows([row[:2] for row in rows], expected_split)
    if folder.name == SAMPLE_SCALE_FACTOR:
        lang_by_id = {
            doc_id: lang for doc_id, _, lang, *_ in table(folder, "documents")
        }
        assert (
            np.mean(
                [
                    predicted == lang_by_id[doc_id]
                    for doc_id, held_out, predicted, _ in rows
                    if held_out
                ]
            )
            > 0.98
        )


def test_every_document_is_graded(result, folder):
    assert_same_rows(
        [row[:1] for row in result(queries.quality_grades)],
        [row[:1] for row in texts(folder)],
    )


def test_quality_selection_matches_held_out_labels(spark, data_dir):
    rows = collect_rows(queries.quality_grades(spark, str(data_dir / "sf0.1")))
    selected = {
        doc_id: is_selected for doc_id, is_selected, *_, held_out in rows if held_out
    }
    labels = [row for row in table(data_dir / "sf0.1", "labels") if row[0] in selected]
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, quality, toxic in labels
                if quality and not toxic
            ]
        )
        > 0.99
    )
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, quality, toxic in labels
                if toxic or not quality
            ]
        )
        < 0.07
    )


def test_sampled_pieces_decode_to_original_text(result, folder):
    model = SentencePieceProcessor(model_proto=TokenizerFile.read(PIECE_MODEL).content)
    rows = result(queries.sampled_pieces)
    decoded = [
        (doc_id, *{model.decode(sample["ids"]) for sample in samples}, round_trip)
        for doc_id, samples, round_trip in rows
    ]
    assert_same_rows(decoded, [(*row, True) for row in texts(folder)])


def test_html_extraction_returns_article_text(result, folder):
    def extract_article(page: str | None) -> str:
        blocks = re.split(
            "<[^>]*>",
            "".join(re.findall("<article>(.*)</article>", page or "", re.DOTALL)),
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in table(folder, "pages")
    ]
    assert_same_rows(result(queries.html_extraction), expected)
    for *_, page in table(folder, "pages"):
        assert extract_page_text(
            (page or "").replace("article>", "div>"), window=3, surge_chars=80
        ) == extract_article(page)


def test_token_counts_match_reference_tokenizer(result, folder):
    tokenizer = Tokenizer.from_buffer(TokenizerFile.read(BYTE_TOKENIZER).content)
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts(folder)
    ]
    assert_same_rows(
        [row[:4] for row in result(queries.token_counts)],
        [(*row, row[2] > 1024) for row in counts],
    )


def test_contamination_flags_match_verbatim_benchmark_search(result, folder):
    items = sorted(row for row in table(folder, "benchmark") if row[1])
    exact_matches = [
        (doc_id, [item_id for item_id, item in items if item in text])
        for doc_id, text in texts(folder)
    ]
    expected = [
        (doc_id, bool(ids), ids, float(bool(ids))) for doc_id, ids in exact_matches
    ]
    assert_same_rows([row[:-1] for row in result(queries.decontamination)], expected)
    assert all(
        (cosine > 0.4) == is_contaminated
        for _, is_contaminated, *_, cosine in result(queries.decontamination)
    )


def test_pii_matches_reference_regexes(result, folder):
    def build_pii_summary(text: str) -> tuple:
        spans = naive_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    rows = result(queries.personal_data)
    assert_same_rows(
        [row[:-1] for row in rows],
        [(doc_id, *build_pii_summary(text)) for doc_id, text in texts(folder)],
    )
    for *_, spans, scores in rows:
        assert 2 * len(scores) == spans.count(":") and all(
            0 < score <= 1 for score in scores
        )


def test_pipeline_keeps_most_documents_and_removes_duplicates_and_contamination(
    result, folder
):
    model = SentencePieceProcessor(model_proto=TokenizerFile.read(PIECE_MODEL).content)
    rows = result(corpus_pipeline.run)
    output_texts = [model.decode(samples[0]["ids"]) for *_, samples in rows]
    assert len(set(output_texts)) == len(output_texts) >= len(texts(folder)) / 2 and [
        row[3] for row in rows
    ] == list(map(len, output_texts))
    assert not any(
        item in text
        for _, item in table(folder, "benchmark")
        if item
        for text in output_texts
    )


def test_cli_writes_query_result(spark, result, folder, tmp_path):
    main(["html_extraction", str(folder), f"{tmp_path}/texts"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/texts"), result(queries.html_extraction)
    )
