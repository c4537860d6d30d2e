"""Detects and redacts PII in documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.llm.frames import temp_column_name, sanitize_text
from microtome.llm.pii.candidates import KINDS, candidate_spans, validated_spans
from microtome.llm.pii.model import Detector
from microtome.llm.spans import let, max_preceding_ends, redact_spans


def find_personal_data(
    docs: DataFrame, detector: Detector, *, text: str = "text"
) -> DataFrame:
    """Add ``personal_data``: each document's PII spans, sorted by start and then in ``KINDS`` order.

    A span has ``kind``, ``start``, ``end``, ``certain`` and ``probability``. Every validated match
    of a strict format is certain. A candidate is included if its probability meets its kind's
    threshold and it is not nested in another span. Among candidates with the same bounds the most
    probable is kept, with ties broken by ``KINDS`` order.

    Rows are processed independently, without a shuffle, so duplicate rows are kept and get
    identical spans. Null or empty text has no spans, long text is never truncated, and empty input
    produces empty output.
    """
    candidates_col = temp_column_name(docs, "proposed")
    scores_col = temp_column_name(docs, "scores")
    thresholds = F.create_map(
        *(F.lit(x) for pair in detector.thresholds.items() for x in pair)
    )
    accepted_spans = F.filter(
        F.zip_with(
            candidates_col,
            scores_col,
            lambda span, score: _build_scored_span(span, False, score),
        ),
        lambda span: span["probability"] >= thresholds[span["kind"]],
    )
    certain_spans = F.transform(
        validated_spans(sanitize_text(text)),
        lambda s: _build_scored_span(s, True, F.lit(1.0)),
    )
    scores_sql = (
        f"transform({candidates_col}.features, features -> {detector.probability_sql})"
    )
    return (
        docs.withColumn(candidates_col, candidate_spans(sanitize_text(text)))
        .withColumn(scores_col, F.expr(scores_sql))
        .withColumn(
            "personal_data", _drop_nested_spans(F.concat(certain_spans, accepted_spans))
        )
        .drop(candidates_col, scores_col)
    )


def redact_personal_data(
    docs: DataFrame, detector: Detector, *, text: str = "text"
) -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder, and null text stays null. The
    ``personal_data`` column is still added, with offsets into the original text.
    """
    annotated = find_personal_data(docs, detector, text=text)
    return annotated.withColumn(
        text, redact_spans(F.make_valid_utf8(text), F.col("personal_data"))
    )


def _build_scored_span(span: Column, certain: bool, probability: Column) -> Column:
    fields = (span[name].alias(name) for name in ("kind", "start", "end"))
    return F.struct(
        *fields, F.lit(certain).alias("certain"), probability.alias("probability")
    )


def _drop_nested_spans(spans: Column) -> Column:
    def kind_order(span: Column) -> Column:
        return F.array_position(F.lit(list(KINDS)), span["kind"])

    def keep_outermost(sorted_spans: Column) -> Column:
        return let(
            max_preceding_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s["certain"] | (s["end"] > max_ends[i])
            ),
        )

    enclosing_first = _sort_spans(
        spans,
        lambda s: [
            s["start"],
            -s["end"],
            ~s["certain"],
            -s["probability"],
            kind_order(s),
        ],
    )
    return _sort_spans(
        let(enclosing_first, keep_outermost), lambda s: [s["start"], kind_order(s)]
    )


def _sort_spans(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda span: F.struct(F.struct(*key(span)), span.alias("span"))
    )
    return F.transform(F.sort_array(keyed), lambda entry: entry["span"])
