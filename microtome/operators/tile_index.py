"""An indexed copy of the tile table that supports spatial lookups without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microtome.functions.geometry import TILE, TILE_BYTES, Box, explode_grid_squares
from microtome.operators.file_index import FileIndex
from microtome.operators.grouping import estimate_num_partitions
from microtome.operators.tiles import (
    BLOCK_TILES,
    deduplicate_tiles,
    get_tile_block_columns,
    compute_tile_signature,
)
from microtome.sources.table import Table

TILES_PER_FILE_SETTING = "spark.microtome.tilesPerFile"
_TILES_PER_FILE = 2048
# Each task sorts about 128 MB at most, even if the pixels are incompressible.
_TILES_PER_TASK = 8192


class IndexedTiles:
    """Valid, deduplicated tiles, clustered into files by block, with a block-to-file index.

    The copy is written once and rebuilt only if the source tiles change. Tiles are stored in
    ``compress_tiles`` format, which keeps the sort small and leaves them ready for batch shuffles.
    """

    def __init__(self, tiles: DataFrame, folder: str):
        spark = tiles.sparkSession
        self.table = Table(
            spark,
            folder,
            row_bytes=TILE_BYTES,
            rows_per_file=int(
                spark.conf.get(TILES_PER_FILE_SETTING, str(_TILES_PER_FILE))
            ),
            made_from=compute_tile_signature(tiles),
        )
        if not self.table.exists():
            n_tasks = estimate_num_partitions(spark, tiles.count(), _TILES_PER_TASK)
            self.table.overwrite(
                deduplicate_tiles(tiles, as_compressed=True, n_tasks=n_tasks)
            )
        self._index = FileIndex(
            self.table, pid=F.col("pid"), **get_tile_block_columns()
        )

    def under(self, df: DataFrame, box: Box) -> DataFrame:
        """Read all tiles from the files with a block that overlaps any row's bounding box."""
        blocks_df = explode_grid_squares(df, box, BLOCK_TILES * TILE, ("bx", "by"))
        return self.table.read_files(self._index.files_with(blocks_df))
