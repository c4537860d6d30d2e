"""Mixes sources to target weights by Poisson resampling of their documents.

Sizes are UTF-8 bytes of text, plus one for the separator that follows every document in training.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.llm.frames import row_hash, stash_columns, restore_columns
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.joins import join_lookup
from microtome.workspace import checkpoint_with_metrics, stage

_BYTES_PER_TASK = 32 << 20
_COPIES_PER_CHUNK = 256


def build_mixing_plan(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Compute ``n_documents``, ``size``, ``target_share`` and sampling ``rate`` per ``source``.

    The mixture is ``epochs`` times the size of the corpus. ``weights`` are normalised over the
    sources present in the data, and unlisted sources get weight 0. If ``weights`` is omitted, each
    source is weighted by its size to the power 1 / ``temperature``, which upsamples small sources.
    A null source is treated like any other, under the key None. If all weights are 0, so are all
    shares and rates.
    """
    if (
        not all(0 <= x < math.inf for x in [epochs, *(weights or {}).values()])
        or temperature <= 0
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    source_sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        F.count("*").alias("n_documents"),
        F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias(
            "size"
        ),
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    sources, totals = checkpoint_with_metrics(
        source_sizes.withColumn("weight", weight),
        weight=F.sum("weight"),
        size=F.sum("size"),
    )
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = share * (epochs * (totals["size"] or 0)) / F.col("size")
    # Round to single precision to mask differences caused by the summation order across tasks.
    rate = rate.cast("float").cast("double")
    return sources.withColumns({"target_share": share, "rate": rate}).drop("weight")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 42,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Resample documents according to ``build_mixing_plan`` and shuffle the result globally.

    A document's ``n_copies`` is the Poisson quantile, at its source's ``rate``, of a hash of the
    seed and its id, so it is independent of file layout and task retries. Each copy is a row with
    a zero-based ``copy`` index. Rows are ordered by ``shuffle_key`` within and across partitions.

    Rows with a duplicate id, including null, are sampled by a hash of all their values instead.
    Among those, m identical rows are collapsed into one document at m times the rate, which has the
    same distribution as m independent draws. This preserves the weights however often a row is
    duplicated, and its copies are distributed across all tasks. Null or empty text has size 1 and
    is sampled like any other, long text is never truncated, and empty input produces empty output.
    """
    plan = build_mixing_plan(
        docs, weights, temperature=temperature, epochs=epochs, source=source, text=text
    )
    n_bytes, max_rate = plan.agg(
        F.sum(F.col("rate") * F.col("size")), F.max("rate")
    ).first()
    num_partitions = estimate_num_partitions(
        docs.sparkSession, int(n_bytes or 0), _BYTES_PER_TASK
    )

    id_hash = F.xxhash64(F.col(id_column).cast("string"))
    rows = stash_columns(docs, key=_source_key(F.col(source)), identity=id_hash)
    with_rates = join_lookup(
        rows, plan.select(_source_key(F.col("source")).alias("key"), "rate"), ["key"]
    )
    duplicate_ids = stage(
        rows.groupBy("identity").count().filter("count > 1").select("identity")
    )

    # Avoid skew: a tiny source with a large weight would otherwise be replicated by only a few tasks.
    skew_partitions = num_partitions if (max_rate or 0) > _COPIES_PER_CHUNK else None
    if duplicate_ids.isEmpty():
        copies = _replicate_rows(with_rates, F.col("rate"), seed, skew_partitions)
    else:
        unique_rows, duplicate_rows = (
            join_lookup(with_rates, duplicate_ids, ["identity"], how)
            for how in ("anti", "semi")
        )
        deduplicated = (
            duplicate_rows.groupBy(*duplicate_rows.columns)
            .count()
            .withColumn("identity", row_hash())
        )
        copies = _replicate_rows(
            unique_rows, F.col("rate"), seed, skew_partitions
        ).union(
            _replicate_rows(
                deduplicated, F.col("rate") * F.col("count"), seed, num_partitions
            ).drop("count")
        )
    keyed = copies.withColumn("shuffle_key", seeded_uniform(seed, "identity", "copy"))

    mixture = restore_columns(keyed, docs, "rate", "n_copies", "copy", "shuffle_key")
    # The keys are uniform, so equal-width range partitions avoid the sampling pass of a global sort.
    partition_id = (F.col("shuffle_key") * num_partitions).cast("int")
    return mixture.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def poisson_quantiles(draws: np.ndarray, rate: float) -> np.ndarray:
    """Return, for each draw in [0, 1), the smallest count whose Poisson CDF exceeds it.

    The PMF is built from the ratios of consecutive terms, over all counts that a 53-bit draw can
    reach, so it remains numerically stable at large rates.
    """
    if rate == 0:
        return np.zeros(len(draws), np.int64)
    half_width = 10 * math.sqrt(rate) + 20
    counts = np.arange(max(0, int(rate - half_width)), int(rate + half_width))
    log_mass = np.cumulative_sum(np.log(rate / counts[1:]), include_initial=True)
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], draws, "right")]


def _replicate_rows(
    df: DataFrame, rate: Column, seed: int, num_partitions: int | None
) -> DataFrame:
    """Explode each row into ``n_copies`` rows, a Poisson draw at ``rate`` keyed by ``identity``.

    Copies are generated in chunks, which are first repartitioned if ``num_partitions`` is set. For
    large counts the chunk size is the square root of ``n_copies``, so that neither exploded array
    becomes too large for a row.
    """
    n_copies = F.arrow_udf(_count_copies, "long")(
        seeded_uniform(seed, "identity"), rate
    )
    chunk_size = F.greatest(F.ceil(F.sqrt("n_copies")), F.lit(_COPIES_PER_CHUNK))
    with_counts = df.withColumn("n_copies", n_copies)
    chunks = with_counts.withColumn(
        "lane", _explode_sequence(F.lit(0), F.col("n_copies"), chunk_size)
    )
    if num_partitions:
        chunks = chunks.repartition(num_partitions, "identity", "lane")
    chunk_end = F.least("n_copies", F.col("lane") + chunk_size)
    return chunks.withColumn(
        "copy", _explode_sequence(F.col("lane"), chunk_end, F.lit(1))
    )


def _count_copies(draws: pa.Array, rates: pa.Array) -> pa.Array:
    draws, rates = draws.to_numpy(), rates.to_numpy()
    order = np.argsort(rates)
    counts = np.zeros(len(draws), np.int64)
    unique_rates, group_starts = np.unique(rates[order], return_index=True)
    for rate, indices in zip(unique_rates, np.split(order, group_starts[1:])):
        counts[indices] = poisson_quantiles(draws[indices], rate)
    return pa.array(counts)


def _explode_sequence(start: Column, end: Column, step: Column) -> Column:
    return F.explode(F.when(start < end, F.sequence(start, end - 1, step)))


def _source_key(source: Column) -> Column:
    """Build a null-safe join key in which a null source cannot collide with a named one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    pairs = [
        (_source_key(F.lit(name)), F.lit(float(weight)))
        for name, weight in weights.items()
    ]
    weight_map = F.create_map(*[column for pair in pairs for column in pair]).cast(
        "map<string, double>"
    )
    return F.coalesce(weight_map[_source_key(F.col("source"))], F.lit(0.0))
