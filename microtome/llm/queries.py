"""Jobs that run each corpus operator on a directory of input tables and return an auditable result."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.llm import credentials
from microtome.llm.decontamination import mark_leaks
from microtome.llm.language import fit_language_model, identify_language, is_held_out
from microtome.llm.licenses import find_licenses
from microtome.llm.mixing import mix_sources
from microtome.llm.pii import candidates
from microtome.llm.pii.examples import generate_synthetic_examples
from microtome.llm.pii.model import Detector, fit_detector
from microtome.llm.pii.redaction import find_personal_data
from microtome.llm.repetition import evaluate_repetition
from microtome.llm.sharding import assign_shards, compute_shard_id
from microtome.llm.simhash import near_duplicate_groups
from microtome.llm.spans import listed
from microtome.llm.tables import read_corpus
from microtome.llm.warc_reader import read_warc, resolve_revisits
from microtome.llm.warc_writer import PAGE_HEADER, WarcLayout, write_warc
from microtome.workspace import resolve_output_folder

# Per-record storage overhead in addition to the text: an id and a length.
_RECORD_OVERHEAD_BYTES = 16


def secret_scan(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """List each document's secrets, with counts and a digest of those in a known format."""
    annotated = credentials.find_secrets(
        read_corpus(spark, data_dir), vocabulary_file=vocabulary_file
    )
    known_format_spans = F.filter(
        "secrets", lambda span: span["kind"] != credentials.RANDOM_KIND
    )
    return annotated.select(
        "doc_id",
        *_span_summary_columns(
            F.col("secrets"), known_format_spans, credentials.FORMATS
        ),
    )


def source_mixing(
    spark: SparkSession, data_dir: str, temperature: float = 2.0, epochs: float = 1.0
) -> DataFrame:
    """Sample a shuffled training mixture that upsamples small sources."""
    return mix_sources(
        read_corpus(spark, data_dir), temperature=temperature, epochs=epochs
    )


def language_id(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict every document's language."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out("doc_id"))
    model = fit_language_model(
        docs.filter("NOT held_out"), vocabulary_file=vocabulary_file
    )
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_scan(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those in a strict format.

    The detector is loaded from ``model_dir`` if given, and otherwise trained on synthetic examples.
    """
    docs = read_corpus(spark, data_dir)
    model = (
        Detector.load(spark, model_dir)
        if model_dir
        else fit_detector(generate_synthetic_examples(docs))
    )
    spans = F.col("personal_data")
    summary_columns = _span_summary_columns(
        spans, F.filter(spans, lambda span: span["certain"]), candidates.FORMATS
    )
    return find_personal_data(docs, model).select("doc_id", *summary_columns)


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    segment_bytes: int = 8192,
) -> DataFrame:
    """Write all pages to WARC files in ``archives``, then read them back and report the records."""
    archive_dir = f"{resolve_output_folder(spark, 'warc_round_trip', out_dir)}/archives"
    write_warc(
        read_corpus(spark, data_dir, "pages"), archive_dir, WarcLayout(segment_bytes)
    )
    records = resolve_revisits(read_warc(spark, archive_dir, max_payload_bytes=0))
    page_id, original_page_id = (
        F.col(name)[PAGE_HEADER.lower()] for name in ("headers", "original")
    )
    return records.select(
        page_id.cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        original_page_id.cast("long").alias("refers_to"),
        F.map_contains_key("headers", "warc-segment-number").alias("segmented"),
        "status",
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the licence mentions and notices in each document."""
    return find_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.first_word").alias("first_word"),
        F.array_max("mentions.first_word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        "score",
    )


def jump_sharding(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard under ``n_shards + 1`` shards.

    ``law`` is always ``key``, meaning that assignment depends only on the id and the shard count.
    Null text counts as zero bytes.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(records, n_shards)
    return sharded.withColumn("grown_shard", compute_shard_id("doc_id", n_shards + 1))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and containment score."""
    docs = read_corpus(spark, data_dir)
    annotated = mark_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    contaminated = (F.col("n_items") > 0).alias("contaminated")
    return annotated.select("doc_id", contaminated, "n_items", "containment", "items")


def _span_summary_columns(
    spans: Column, base_spans: Column, kinds: Iterable[str]
) -> list[Column]:
    """Build columns for the per-kind counts and digest of ``base_spans``, and a list of all spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(base_spans), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
