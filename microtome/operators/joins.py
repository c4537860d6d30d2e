"""Join helpers that salt hot keys and broadcast only data with a measured or fixed size bound."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, NumericType, StringType

from microtome.functions.geometry import ceil_div, explode_range
from microtome.workspace import checkpoint

BROADCAST_SETTING = "spark.microtome.broadcastBytes"
HOT_KEY_SETTING = "spark.microtome.hotKeyRows"
_BROADCAST_BYTES = 64 << 20
_HOT_KEY_ROWS = 1_000_000
# Keys ranked below this limit hold too small a share of the rows to cause significant skew.
MAX_HOT_KEYS = 10_000


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of atomic and numeric array columns."""
    row_bytes = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(getattr(field.dataType, "elementType", None), NumericType):
            row_bytes += 8 * F.coalesce(F.array_size(field.name), F.lit(0))
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def is_broadcastable(df: DataFrame) -> bool:
    """Measure ``df`` and return whether its size is below the broadcast threshold."""
    (n_bytes,) = df.agg(_estimate_total_bytes(df)).first()
    return n_bytes < int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a much smaller lookup table; ``how`` is inner, left, semi or anti.

    Uses a broadcast join if the lookup is small enough and a salted shuffle join otherwise.
    Measuring the lookup evaluates it, so checkpoint it first if it is expensive to compute.
    """
    on = list(on)
    if is_broadcastable(lookup_df):
        joined_df = df.join(F.broadcast(lookup_df), on, how)
    else:
        joined_df = salted_join(df, lookup_df, on, how)
    return joined_df.select(*dict.fromkeys([*df.columns, *joined_df.columns]))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` in proportion to its row count.

    Only the lookup rows of hot keys are replicated. The salt is derived from the row's partition
    ID, which is stable across task retries and also spreads out duplicate rows.
    """
    rows_per_task = int(df.sparkSession.conf.get(HOT_KEY_SETTING, str(_HOT_KEY_ROWS)))
    salt_counts_df = df.groupBy(*on).agg(
        ceil_div(F.count("*"), rows_per_task).alias("_salts")
    )
    hot_keys_df = checkpoint(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_HOT_KEYS)
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(F.broadcast(hot_keys_df), on, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    left_df = add_salt(df, (F.spark_partition_id() % n_salts).cast("int"))
    right_df = add_salt(
        lookup_df.distinct() if how in ("semi", "anti") else lookup_df,
        explode_range(n_salts),
    )
    return left_df.join(hint_shuffle_join(right_df), [*on, "_salt"], how).drop("_salt")


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that a side that grows with the data is never auto-broadcast."""
    return df.hint("merge")


class KeyBloomFilter:
    """A Bloom filter over join keys, used to keep large unmatched rows out of a shuffle.

    It is stored as a table of at most 2^20 64-bit words, so it can be broadcast regardless of the
    number of keys. There are no false negatives. Beyond ``CAPACITY`` keys the false positive rate
    rises, which affects performance but not results. Keys are hashed, so their types must match on
    both sides.
    """

    CAPACITY = 4 << 20
    _WORD = "shiftrightunsigned(_hash, 44) AS _word"
    _BITS = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * k}) & 63))" for k in range(4)
    )

    def __init__(self, df: DataFrame, keys: Sequence[Column | str]):
        grouped_by_word = self._address(df, keys).groupBy("_word")
        self._words = F.broadcast(grouped_by_word.agg(F.bit_or("_bits").alias("_set")))

    def mark(
        self, df: DataFrame, keys: Sequence[Column | str], flag_col: str
    ) -> DataFrame:
        """Add a boolean column that is false where the row's key is definitely not in the filter."""
        joined_df = self._address(df, keys).join(self._words, "_word", "left")
        return joined_df.select(
            *df.columns, F.expr("(_set & _bits) <=> _bits").alias(flag_col)
        )

    def _address(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
        return hashed_df.selectExpr("*", self._WORD, f"{self._BITS} AS _bits")
