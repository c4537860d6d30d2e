"""A tile table that always holds the latest readable scan of every uploaded slide."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.functions.geometry import TILE_BYTES
from microtome.operators.joins import join_lookup
from microtome.operators.scans import get_latest_scans, decode_tiles, validate_files
from microtome.sources.table import Table
from microtome.sources.uploads import land_uploads
from microtome.workspace import checkpoint, run_concurrently


class TileStore:
    """A folder with the landed ``files`` and the ``tiles``, ``ledger`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files = f"{folder}/files"
        self.tiles = Table(
            spark, f"{folder}/tiles", partition_by="pid", row_bytes=TILE_BYTES
        )
        self.ledger = Table(spark, f"{folder}/ledger")
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def ingest(self, uploads_df: DataFrame) -> "TileStore":
        """Ingest uploads idempotently, in any order.

        An upload is decoded only if it is readable and newer than its slide's stored scan. The
        ledger is written last, so a retry after an interruption reprocesses the same uploads.
        """
        if self.ledger.exists():
            uploads_df = join_lookup(
                uploads_df,
                self.ledger.read().select("upload_id"),
                ["upload_id"],
                "anti",
            )
        validated_df = checkpoint(validate_files(land_uploads(uploads_df, self.files)))
        candidates_df = validated_df.withColumn("is_new", F.lit(True))
        if self.ledger.exists():
            candidates_df = candidates_df.unionByName(
                self.ledger.read(), allowMissingColumns=True
            )
        new_scans_df = get_latest_scans(candidates_df).filter("is_new")
        rejected_df = self.quarantine.absent(
            validated_df.filter("verdict != 'readable'"), ["upload_id"]
        )
        run_concurrently(
            uploads_df.sparkSession,
            [
                lambda: self.tiles.replace_partitions(decode_tiles(new_scans_df)),
                lambda: self.quarantine.append(rejected_df),
            ],
        )
        self.ledger.append(validated_df)
        return self
