import pyarrow.parquet as pq

from corpus_pipeline import COLUMNS, PIPELINE_STAGES, keep_known_languages, run
from linkvox.llm import queries
from linkvox.llm.tables import SCHEMAS
from tests.llm.corpus import replace_random_words, generate_text
from tests.support.built_tables import arrow_table
from tests.support.compare import assert_same_rows, collect_rows


def document(doc_id: int | None, text: str | None, lang: str | None = "north") -> tuple:
    return doc_id, text, lang, None, text and len(text) or None


def test_each_stage_filters_previous_stage_output(spark, cluttered, tmp_path):
    item = generate_text("item", 30)
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], [(1, item)]), tmp_path / "benchmark.parquet"
    )
    clean = [document(doc_id, generate_text(doc_id, 120)) for doc_id in range(10)]
    unchanged = [
        document(None, generate_text("no id", 50, "south"), "south"),
        document(11, generate_text("long", 20_000), None),
    ]
    unknown_language = [
        document(20, None),
        document(21, ""),
        document(22, "1 + 1"),
        document(23, "ελληνικά", None),
    ]
    with_footer = [
        document(doc_id, f"{text}\nskvor thaing") for doc_id, text, *_ in clean
    ]
    with_footer.append(document(30, "Skvor thaing"))
    duplicates = [
        document(40, replace_random_words(generate_text(0, 120), 0, edits=1)),
        document(41, generate_text(1, 120)),
        unchanged[0],
    ]
    contaminated = [document(50, f"{generate_text('leak', 90)} {item}")]

    rows = with_footer + unchanged + unknown_language + duplicates + contaminated
    expected_by_stage = [
        with_footer + unchanged + duplicates + contaminated,
        clean + unchanged + duplicates + contaminated,
        clean + unchanged + contaminated,
    ]
    for (_, stage), expected in zip(
        PIPELINE_STAGES, [*expected_by_stage, clean + unchanged]
    ):
        result_df = stage(spark, cluttered(rows, SCHEMAS["documents"]), str(tmp_path))
        assert result_df.columns == COLUMNS
        assert_same_rows(rows := collect_rows(result_df), expected)
    encoded = collect_rows(
        PIPELINE_STAGES[-1][1](
            spark, cluttered(rows, SCHEMAS["documents"]), str(tmp_path)
        )
    )
    assert_same_rows(
        [(row[0], len(row[-1])) for row in encoded], [(row[0], 2) for row in rows]
    )


def test_language_filter_keeps_documents_with_letters_when_corpus_is_unlabelled(
    spark, frame
):
    rows = [
        document(1, "word", None),
        document(2, "123", None),
        document(3, None, None),
    ]
    assert (
        collect_rows(keep_known_languages(spark, frame(SCHEMAS["documents"], rows), ""))
        == rows[:1]
    )


def test_language_filter_drops_documents_with_tied_scores(spark, frame):
    rows = [
        document(1, "same left", "a"),
        document(2, "same right", "b"),
        document(3, "same", None),
    ]
    assert_same_rows(
        keep_known_languages(spark, frame(SCHEMAS["documents"], rows), ""), rows[:2]
    )


def test_decontamination_uses_benchmark_answers(spark, tmp_path):
    # The question and answer are synthetic test data.
    benchmark = arrow_table(
        f"{SCHEMAS['benchmark']}, answer int", [(1, "Velmar's age?", 412)]
    )
    rows = [
        document(1, f"{generate_text(1, 80)} Velmar's age? 412."),
        document(2, f"{generate_text(2, 80)} Velmar's age? Unknown."),
    ]
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    contamination_df = queries.decontamination(spark, str(tmp_path))
    assert_same_rows(
        contamination_df.select("doc_id", "contaminated"), [(1, True), (2, False)]
    )
    assert collect_rows(run(spark, str(tmp_path)).select("doc_id")) == [(2,)]
