"""All addresses and numbers are synthetic or are published examples from the relevant standards."""

import random

from linkvox.llm.pii import detect_pii
from tests.llm.corpus import DOCS_SCHEMA, edge_case_rows
from tests.llm.plain import naive_pii_spans
from tests.support.compare import get_physical_plan, collect_rows

TEXT_FRAGMENTS = [
    *" .-+@()a1\n\U0001f600",
    "a@b.c",
    "10.0.0.255",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 (202) 555-0143",
]
CASES = {
    "Card 4111-1111-1111-1111, not 4111-1111-1111-1112": [
        ("card", "4111-1111-1111-1111", 1.0)
    ],
    "order 4111111111111111": [("card", "4111111111111111", 0.35)],
    "the server at 192.0.2.1": [("ip", "192.0.2.1", 0.95)],
    "Version 1.2.3.4": [("ip", "1.2.3.4", 0.25)],
    "0000192.0.2.1 and 192.0.2.99999999999999999999": [("ip", "0000192.0.2.1", 0.6)],
    "observer, far from the word server"
    + " " * 40
    + "192.0.2.1": [("ip", "192.0.2.1", 0.6)],
    "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", "GB82 WEST 1234 5698 7654 32", 1.0)],
    "DE89370400440532013000, DE88370400440532013000": [
        ("iban", "DE89370400440532013000", 0.85)
    ],
    "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.75)],
    "part 123-45-6789": [],
    "SSN: 666-45-6789": [],
    "routing 123456780, routing 123456781": [("routing", "123456780", 0.65)],
    "Téléphone (202) 555-0143": [("local_phone", "(202) 555-0143", 0.75)],
    "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 0.95)],
}


def test_spans_match_reference_regexes(cluttered):
    rng = random.Random(0)
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=doc_id % 25)))
        for doc_id in range(2_000)
    ]
    rows += [
        (0, "1 " * 50_000 + "x@y" + ".z" * 50_000),
        (0, "\U0001f600 a@b.c 1.2.3.4; " * 5_000),
    ]
    pii_df = detect_pii(cluttered(rows))
    assert not any(
        operator in get_physical_plan(pii_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    result = collect_rows(pii_df.select("doc_id", "text", "spans", "searched"))
    assert [row[:2] for row in result] == rows
    for _, text, spans, passthrough in result:
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == naive_pii_spans(text) and passthrough == "mine"
        assert all(text[span["start"] : span["end"]] == span["value"] for span in spans)


def test_validates_checksums_and_adjusts_scores_by_context(frame):
    result = collect_rows(detect_pii(frame(DOCS_SCHEMA, enumerate(CASES))))
    assert {
        text: [(span["kind"], span["value"], span["score"]) for span in spans]
        for _, text, spans in result
    } == CASES
