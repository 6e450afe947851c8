"""PII detection using built-in Spark functions: regex matching, checksum validation and context scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkvox.functions.names import make_unique_column_name
from linkvox.llm.documents import text_or_empty

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value: string, score: double>>"
)
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = "version|release|build|serial|order|invoice|tracking|isbn|sku"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one `kind` of PII: matches of `pattern` that pass `is_valid` become spans.

    A nearby context word from `cues` raises the base `score`. Every match must contain a digit or `@`. Patterns
    avoid backtracking, so long runs of digits or letters take linear time and do not grow the stack. If `firm`
    is set, spans are reported regardless of their context-adjusted score.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    cues: str
    firm: bool = False


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_sum(digits: Column, term_func: Callable[[Column, Column], Column]) -> Column:
    """Sum `term_func(digit, index)` over all digits, using zero-based indices."""
    terms = F.transform(
        F.split(digits, ""), lambda digit, index: term_func(F.ascii(digit) - 48, index)
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)


def is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(value)
    return F.length(digits).between(13, 19) & (
        _digit_sum(F.reverse(digits), compute_luhn_term) % 10 == 0
    )


def is_iban(value: Column) -> Column:
    """Validate the IBAN length (15 to 34 characters) and mod-97 checksum.

    The remainder must be 1 after moving the first four characters to the end and mapping A-Z to 10-35.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        return (
            F.when(code < 65, remainder * 10 + code - 48).otherwise(
                remainder * 100 + code - 55
            )
            % 97
        )

    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def is_routing_number(value: Column) -> Column:
    """Validate the ABA checksum: the digit sum with repeating weights 3, 7, 1 must be divisible by 10."""
    return (
        _digit_sum(
            value, lambda digit, index: digit * F.get(F.lit([3, 7, 1]), index % 3)
        )
        % 10
        == 0
    )


def is_ip_address(value: Column) -> Column:
    """Check that no octet exceeds 255."""
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"^0*+([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"),
    )


_PHONE_CONTEXT_WORDS = (
    "phone|telephone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"
)

EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    is_valid=lambda value: F.lit(True),
    score=0.9,
    cues="e-?mail|mailto|contact|write|courriel|correo",
    firm=True,
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    is_ip_address,
    0.6,
    "ip|host|server|client",
    firm=True,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    is_valid=is_card_number,
    score=0.7,
    cues="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
    firm=True,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    is_valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
    score=0.6,
    cues=_PHONE_CONTEXT_WORDS,
    firm=True,
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
    is_valid=is_iban,
    score=0.85,
    cues="iban|account|bank|konto|compte|cuenta",
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|0000$"),
    score=0.4,
    cues="ssn|social security",
)
ROUTING_NUMBER = Recognizer(
    "routing",
    r"(?<![\w.+-])[0-9]{9}(?![\w-])",
    is_routing_number,
    0.3,
    "routing|aba|transit",
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
    is_valid=lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
    score=0.4,
    cues=_PHONE_CONTEXT_WORDS,
)
RECOGNIZERS = (
    EMAIL,
    IP,
    CARD,
    PHONE,
    IBAN,
    SOCIAL_SECURITY,
    ROUTING_NUMBER,
    LOCAL_PHONE,
)


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a `spans` array of `(kind, start, end, value, score)`, in `recognizers` order and then by start offset.

    Each recognizer finds the leftmost non-overlapping matches and drops invalid ones without retrying shorter
    matches. Spans of different kinds may overlap. Offsets are zero-based code point positions, and `end` is
    exclusive. A context word within 40 characters adds 0.35 to the score, and a negative one such as "version"
    subtracts 0.35. Context stops at the adjacent candidate of the same kind. Spans scoring below `min_score`
    are dropped unless their recognizer is `firm`.

    Null or empty texts have no spans, and long texts are scanned in full. Rows are processed independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. An existing `spans`
    column is overwritten.
    """
    text = text_or_empty()
    prefilter_col = make_unique_column_name(docs, "searched")
    spans = F.concat(
        *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
    )
    return (
        docs.withColumn(prefilter_col, text.rlike("[0-9@]"))
        .withColumn(
            "spans",
            F.when(F.col(prefilter_col), spans).otherwise(F.array()).cast(SPANS_SCHEMA),
        )
        .drop(prefilter_col)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Return the spans detected by one recognizer.

    Spark does not expose the offsets of all matches, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            value = F.get(values, index)
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                _score_with_context(
                    recognizer, F.get(gaps, index), F.get(gaps, index + 1)
                ).alias("score"),
            )
            return F.when(recognizer.is_valid(value), fields)

        offset_deltas = F.transform(
            values, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
        )
        return F.transform(_prefix_sums(offset_deltas, F.size(values)), build_span)

    matches_and_gaps = F.struct(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0).alias("values"),
        F.split(text, recognizer.pattern).alias("gaps"),
    )
    candidates = _bind_once(
        matches_and_gaps, lambda parts: build_spans(parts["values"], parts["gaps"])
    )
    return F.filter(
        candidates, lambda span: span.score >= (0.0 if recognizer.firm else min_score)
    )


def _prefix_sums(values: Column, length: Column) -> Column:
    """Compute prefix sums in O(log n) passes. Appending one element at a time would be quadratic."""

    def add_shifted_sums(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    levels = F.sequence(F.lit(0), F.log2(F.greatest(length, F.lit(1))).cast("int"))
    return F.aggregate(levels, values.cast("array<int>"), add_shifted_sums)


def _score_with_context(
    recognizer: Recognizer, before: Column, after: Column
) -> Column:
    context = F.concat_ws(
        " ", F.right(before, F.lit(CONTEXT_CHARS)), F.left(after, F.lit(CONTEXT_CHARS))
    )

    def has_context_word(pattern: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        has_context_word(recognizer.cues) - has_context_word(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)
