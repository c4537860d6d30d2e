"""Patch sources, backed by either a tile table or a folder of slide files."""

import abc
import contextlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession

from microtome.functions.geometry import TILE_BYTES, Scale
from microtome.functions.names import is_in_allowlist, slide_id
from microtome.operators.joins import join_lookup
from microtome.operators.manifest import build_manifest, slide_files
from microtome.operators.patches import get_patch_bounds, map_patches
from microtome.operators.scans import (
    validate_files,
    map_file_patches,
    revalidate_with_opener,
)
from microtome.operators.steps import Step
from microtome.operators.tile_index import IndexedTiles
from microtome.operators.tiles import (
    compress_tiles,
    compute_tile_signature,
    filter_tiles_near,
)
from microtome.sources.files import list_folder
from microtome.sources.readers import SlideReader, open_slide
from microtome.sources.signatures import signature
from microtome.sources.table import Table
from microtome.workspace import checkpoint, divided


@dataclass(frozen=True)
class Slides(abc.ABC):
    """A set of slides. ``listing`` holds the available slides, with the ``slide_files`` columns."""

    listing: DataFrame
    scale: Scale = field(default=Scale(), kw_only=True)

    @abc.abstractmethod
    def map_patches(self, points_df: DataFrame, step: Step) -> DataFrame:
        """Add the step's output columns to every row with a listed ``pid`` and a patch center."""

    def at(self, scale: Scale) -> Self:
        """Return a copy that extracts patches at the given size and zoom level."""
        return replace(self, scale=scale)

    def only(self, pids: Sequence[str] | None) -> Self:
        """Filter to the given slide IDs, or keep all if None. Excluded slides are never read."""
        return replace(
            self,
            listing=self.listing.filter(is_in_allowlist(slide_id("file_name"), pids)),
        )

    def screened(self, quarantine: Table | None = None) -> Self:
        """Drop unreadable files, overwriting the quarantine table with them and their verdicts."""
        return self

    def indexed(self, folder: str) -> Self:
        """Index the slides so that small, frequent lookups read only the data near their points."""
        return self

    @contextlib.contextmanager
    def divided(
        self, points_df: DataFrame, partition_col: Column
    ) -> Iterator[Callable[[int], Self]]:
        """Yield a lookup of slides by partition ID. ``partition_col`` must derive from ``pid``."""
        yield lambda partition_id: self

    def signature(self) -> str:
        """Return a digest that changes when the slides change."""
        return signature(self.listing, self.scale)


@dataclass(frozen=True)
class TiledSlides(Slides):
    """Slides that were decoded into a tile table."""

    tiles: DataFrame
    store: IndexedTiles | None = None

    def map_patches(self, points_df: DataFrame, step: Step) -> DataFrame:
        if self.store is None:
            return map_patches(points_df, self.tiles, step, self.scale)
        points_df = checkpoint(points_df)
        tiles_df = self.store.under(points_df, get_patch_bounds(points_df, self.scale))
        return map_patches(points_df, tiles_df, step, self.scale)

    def only(self, pids: Sequence[str] | None) -> Self:
        return replace(
            super().only(pids), tiles=self.tiles.filter(is_in_allowlist("pid", pids))
        )

    def indexed(self, folder: str) -> Self:
        return replace(self, store=self.store or IndexedTiles(self.tiles, folder))

    @contextlib.contextmanager
    def divided(
        self, points_df: DataFrame, partition_col: Column
    ) -> Iterator[Callable[[int], Self]]:
        nearby_df = filter_tiles_near(
            points_df, get_patch_bounds(points_df, self.scale), self.tiles
        )
        with divided(
            compress_tiles(nearby_df), partition_col, TILE_BYTES
        ) as get_partition:
            yield lambda partition_id: replace(
                self, tiles=get_partition(partition_id), store=None
            )

    def signature(self) -> str:
        return signature(super().signature(), compute_tile_signature(self.tiles))


@dataclass(frozen=True)
class SlideFiles(Slides):
    """Slides read directly from their files. Only points are shuffled, never pixel data.

    An unreadable file does not fail the job: its slide is treated as unlisted.
    """

    opener: Callable[[str], SlideReader] = open_slide
    all_readable: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "SlideFiles":
        return cls(list_folder(spark, str(folder)))

    def map_patches(self, points_df: DataFrame, step: Step) -> DataFrame:
        files_df = build_manifest(self.screened().listing).select("pid", "file_path")
        joined_df = join_lookup(points_df, files_df, ["pid"])
        return map_file_patches(joined_df, step, self.scale, self.opener).drop(
            "file_path"
        )

    def screened(self, quarantine: Table | None = None) -> Self:
        if self.all_readable:
            return self
        validated_df = validate_files(slide_files(self.listing).drop("pid"))
        validated_df = checkpoint(revalidate_with_opener(validated_df, self.opener))
        if quarantine is not None:
            quarantine.overwrite(validated_df.filter("verdict != 'readable'"))
        readable_df = validated_df.filter("verdict = 'readable'").select(
            *self.listing.columns
        )
        return replace(self, listing=readable_df, all_readable=True)
