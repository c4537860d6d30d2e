"""Brute-force reference implementations of the image and connected-component jobs."""

import functools
import hashlib
import itertools
import struct
import zlib
from collections import defaultdict
from datetime import timedelta

import duckdb
import numpy as np

from microtome.plans.inputs_sql import (
    FILES_CTE,
    GRIDS_CTE,
    POINTS_CTE,
    SCORES_CTE,
    VALID_TILES_CTE,
    VECTORS_CTE,
)
from microtome.sources.lab import SCHEMAS, get_input_path


class InMemoryDataset:
    """A directory of input tables, exposed through an in-memory DuckDB database."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.db = duckdb.connect()
        self.db.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            self.db.read_parquet(get_input_path(self.folder, name)).create_view(name)
        self.features = functools.cache(
            lambda *center: self.network(self.patch(*center))
        )

    def sql(self, statement):
        return self.db.sql(statement).to_arrow_table()

    def rows(self, query):
        ctes = ", ".join(
            [POINTS_CTE, FILES_CTE, VALID_TILES_CTE, GRIDS_CTE, SCORES_CTE, VECTORS_CTE]
        )
        return self.sql(f"WITH {ctes} {query}").to_pylist()

    def listed(self, columns, source):
        return self.rows(f"SELECT {columns} FROM {source} SEMI JOIN files USING (pid)")

    @functools.cached_property
    def slides(self):
        slides = defaultdict(dict)
        for row in self.rows(
            "SELECT * FROM slide_tiles WHERE octet_length(rgba) = 16384"
        ):
            pixels = np.frombuffer(row["rgba"], np.uint8).reshape(64, 64, 4)
            slides[row["pid"]][row["tx"], row["ty"]] = pixels[:, :, :3]
        return dict(slides)

    def region(self, pid, level, left, top, width, height):
        image = np.zeros((height, width, 3), np.uint8)
        scale, size = 1 << level, 64 >> level
        for (tx, ty), tile in self.slides.get(pid, {}).items():
            x, y = tx * size - left, ty * size - top
            if -size < x < width and -size < y < height:
                means = (
                    tile.reshape(size, scale, size, scale, 3).sum(axis=(1, 3))
                    // scale**2
                )
                rows, columns = np.mgrid[y : y + size, x : x + size]
                in_bounds = (
                    (rows >= 0) & (rows < height) & (columns >= 0) & (columns < width)
                )
                image[rows[in_bounds], columns[in_bounds]] = means[in_bounds]
        return image

    def patch(self, pid, x, y, level=0):
        return self.region(pid, level, (x >> level) - 149, (y >> level) - 149, 299, 299)

    @functools.cached_property
    def filters(self):
        rows = self.rows("SELECT * FROM net_filters ORDER BY filter_no")
        return np.array([row["weights"] for row in rows]), np.array(
            [row["bias"] for row in rows]
        )

    def network(self, patch):
        (weights, bias), normalized = self.filters, patch / 127.5 - 1
        offsets = itertools.product(range(0, len(patch) - 74, 32), repeat=2)
        conv_outputs = [
            bias + weights @ normalized[y : y + 75, x : x + 75].ravel()
            for y, x in offsets
        ]
        return np.log(1 + np.exp(np.concatenate(conv_outputs)))

    @functools.cached_property
    def slide_model(self):
        return self.rows("SELECT * FROM stored_models WHERE model_name = 'slide_lr'")[0]

    def probability(self, features):
        margin = (
            self.slide_model["intercept"] + features @ self.slide_model["coefficients"]
        )
        return 1 / (1 + np.exp(-margin))

    def features_at(self, row):
        return self.features(row["pid"], row["x_center"], row["y_center"])

    def p_at(self, row):
        return self.probability(self.features_at(row))

    @functools.cached_property
    def scans(self):
        latest_by_pid = {}
        for row in self.rows(
            "SELECT * FROM slide_uploads ORDER BY uploaded_at, upload_id"
        ):
            name, (_, image) = row["file_name"].lower(), read_tiff(row["file_bytes"])
            if name.endswith(".tif") and image is not None:
                latest_by_pid[name[:-4]] = row["upload_id"], image
        return latest_by_pid


def read_tiff(data):
    """Return a TIFF's image file directories (IFDs) and first image, each None if unreadable."""
    try:
        byte_order = {b"II*\0": "<", b"MM\0*": ">"}[(data or b"")[:4]]
        ifds, (ifd_offset,) = {}, struct.unpack_from(byte_order + "I", data, 4)
        while ifd_offset:
            assert ifd_offset not in ifds
            tags = ifds[ifd_offset] = {284: (1,), 317: (1,)}
            (n_entries,) = struct.unpack_from(byte_order + "H", data, ifd_offset)
            for entry_offset in range(
                ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12
            ):
                tag, field_type, n_values, offset = struct.unpack_from(
                    byte_order + "HHII", data, entry_offset
                )
                if field_type in (3, 4):
                    fmt = f"{byte_order}{n_values}{'H' if field_type == 3 else 'I'}"
                    value_offset = (
                        offset if struct.calcsize(fmt) > 4 else entry_offset + 8
                    )
                    tags[tag] = struct.unpack_from(fmt, data, value_offset)
            assert [tags[tag][0] for tag in (258, 259, 262, 277, 284, 317)] == [
                8,
                8,
                2,
                3,
                1,
                1,
            ]
            assert tags[322] and max(map(sum, zip(tags[324], tags[325]))) <= len(data)
            (ifd_offset,) = struct.unpack_from(
                byte_order + "I", data, ifd_offset + 2 + 12 * n_entries
            )
        levels = list(ifds.values())
        assert levels[0][256] and levels[0][257] and levels[0][323]
    except (AssertionError, LookupError, struct.error):
        return None, None
    return levels, _decode_image(data, levels[0])


def _decode_image(data, tags):
    (width,), (height,), (tile_width,), (tile_height,) = (
        tags[tag] for tag in (256, 257, 322, 323)
    )
    try:
        raw_tiles = [
            zlib.decompress(data[offset : offset + size])
            for offset, size in zip(tags[324], tags[325])
        ]
        tiles = [
            np.frombuffer(tile, np.uint8).reshape(tile_height, tile_width, 3)
            for tile in raw_tiles
        ]
    except (zlib.error, ValueError):
        return None
    tile_rows = [
        np.hstack(tile_row)
        for tile_row in itertools.batched(tiles, -(-width // tile_width))
    ]
    return np.vstack(tile_rows)[:height, :width]


def window(image, left, top, side):
    """Crop a square from an image, padding out-of-bounds pixels with black."""
    rows, columns = (np.arange(start, start + side) for start in (top, left))
    in_bounds = (rows >= 0) & (rows < len(image)), (columns >= 0) & (
        columns < image.shape[1]
    )
    crop = np.zeros((side, side, 3), np.uint8)
    crop[np.ix_(*in_bounds)] = image[np.ix_(rows[in_bounds[0]], columns[in_bounds[1]])]
    return crop


def downsample(image, factor):
    """Downsample by averaging square blocks, treating out-of-bounds pixels as black."""
    sums = np.add.reduceat(image.astype(np.int64), range(0, len(image), factor))
    return np.add.reduceat(sums, range(0, image.shape[1], factor), axis=1) // factor**2


def connected_components(cells, neighbor_offsets):
    """Yield the connected components of the cells, ordered by their minimum cell."""
    unvisited = set(cells)
    for start in sorted(cells):
        if start in unvisited:
            unvisited.remove(start)
            component = [start]
            for i, j in component:
                neighbors = {
                    (i + di, j + dj) for di, dj in neighbor_offsets
                } & unvisited
                unvisited -= neighbors
                component += neighbors
            yield component


def area_under_roc(scores, labels):
    """Return ROC AUC: the fraction of positive-negative pairs ranked correctly, ties counting half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    ranks = [np.searchsorted(negatives, positives, side) for side in ("left", "right")]
    return np.mean(ranks) / len(negatives)


def _pixel_sha256(pixels):
    return hashlib.sha256(pixels.tobytes()).hexdigest()


def _image_checksums(image):
    return {"rgb_sha256": _pixel_sha256(image), "byte_sum": int(image.sum())}


def _pixel_statistics(image):
    rows, columns = np.nonzero(image[..., 0] | image[..., 1] | image[..., 2])
    nonblack = image[rows, columns].astype(np.int64)
    sums = dict(zip(("sum_r", "sum_g", "sum_b"), nonblack.sum(axis=0).tolist()))
    moments = {
        "x_moment": int(columns @ nonblack.sum(axis=1)),
        "y_moment": int(rows @ nonblack.sum(axis=1)),
    }
    return {"n_lit": len(nonblack), **sums, **moments}


def _feature_checksums(features):
    return {
        "feature_sum": features.sum(),
        "feature_moment": features @ np.arange(1, 257),
    }


def _overlapping_cells(tiles, side):
    def cell_indices(tile_index):
        return {(64 * tile_index + pixel) // side for pixel in range(64)}

    return {
        cell
        for tx, ty in tiles
        for cell in itertools.product(cell_indices(tx), cell_indices(ty))
    }


def _thumbnail_pixel(dataset, pid, x, y):
    sums = dataset.region(pid, 0, 50 * x, 50 * y, 50, 50).sum(axis=(0, 1))
    return {"x": x, "y": y, **dict(zip("rgb", (sums // 2500).tolist()))}


def _split_into_blocks(image, side):
    padded = np.pad(image, ((0, side), (0, side), (0, 0)))
    for y, x in itertools.product(
        *(range(0, length, side) for length in image.shape[:2])
    ):
        yield x // side, y // side, padded[y : y + side, x : x + side]


def _training_centers(dataset):
    return dataset.listed("DISTINCT pid, x_center, y_center", "training")


def _labeled_points(dataset, source="training"):
    return dataset.listed("line_id, pid, x_center, y_center, label", source)


def _segment_cells(dataset, source="grid"):
    return dataset.listed("segment_id, i, j, pid, x_center, y_center", source)


def slide_thumbnails(dataset):
    for pid, tiles in dataset.slides.items():
        for x, y in _overlapping_cells(tiles, 50):
            yield {"pid": pid, **_thumbnail_pixel(dataset, pid, x, y)}


def slide_pyramid(dataset):
    for (pid, tiles), level in itertools.product(dataset.slides.items(), range(1, 7)):
        parents = [(tx >> level, ty >> level) for tx, ty in tiles]
        for tx, ty in set(parents):
            image = dataset.region(pid, level, 64 * tx, 64 * ty, 64, 64)
            key = {"pid": pid, "zoom_level": level, "tx": tx, "ty": ty}
            yield {
                **key,
                "n_sources": parents.count((tx, ty)),
                **_image_checksums(image),
            }


def slide_zoom_series(dataset):
    for (pid, tiles), level in itertools.product(dataset.slides.items(), range(6)):
        x, y = (64 * min(indices) for indices in zip(*tiles))
        image = dataset.region(pid, level, x >> level, y >> level, 4000, 4000)
        yield {
            "pid": pid,
            "zoom_level": level,
            "x": x,
            "y": y,
            **_pixel_statistics(image),
        }


def segment_view(dataset):
    for row in dataset.listed("*", "segments"):
        image = dataset.region(
            row["pid"], 3, row["x_min"] // 8, row["y_min"] // 8, 2900, 2900
        )
        yield {
            "segment_id": row["segment_id"],
            "pid": row["pid"],
            **_pixel_statistics(image),
        }


def region_read(dataset):
    for row in dataset.rows("SELECT * FROM view_requests"):
        view_id, pid, x, y, level, *dims = row.values()
        is_valid = (
            None not in row.values()
            and 0 <= level <= 6
            and all(0 < n <= 4000 for n in dims)
        )
        checksums = {"rgb_sha256": None, "byte_sum": None}
        if is_valid:
            checksums = _image_checksums(
                dataset.region(pid, level, x >> level, y >> level, *dims)
            )
        yield {"view_id": view_id, "valid": is_valid, **checksums}


def patch_extract(dataset):
    for row in _training_centers(dataset):
        yield {
            **row,
            "n_bytes": 268203,
            "rgb_sha256": _pixel_sha256(dataset.patch(*row.values())),
        }


def patch_normalize(dataset):
    for row in _training_centers(dataset):
        normalized = dataset.patch(*row.values()) / 127.5 - 1
        yield {
            **row,
            "n_values": normalized.size,
            "u_min": normalized.min(),
            "u_max": normalized.max(),
            **dict(zip(("center_r", "center_g", "center_b"), normalized[149, 149])),
            "mean_square": (normalized**2).mean(),
            "weighted_square": (
                np.arange(normalized.size) % 1000 * normalized.ravel() ** 2
            ).mean(),
        }


def patch_zoom_levels(dataset):
    for row, level in itertools.product(_training_centers(dataset), (1, 2)):
        yield {
            **row,
            "zoom_level": level,
            **_image_checksums(dataset.patch(*row.values(), level)),
        }


def patch_feature_build(dataset):
    for row in _labeled_points(dataset):
        yield {**row, "features": dataset.features_at(row)}


def stream_patch_features(dataset):
    for row in _labeled_points(dataset):
        yield {**row, **_feature_checksums(dataset.features_at(row))}


def patch_feature_upsert(dataset):
    patches = {}
    for row in sorted(
        dataset.listed("*", "training"), key=lambda r: (r["delivered_at"], r["line_id"])
    ):
        delivery_date = row["delivered_at"].date()
        week_start = delivery_date - timedelta(days=delivery_date.weekday())
        center = {name: row[name] for name in ("pid", "x_center", "y_center", "label")}
        new_row = {
            **center,
            "cut_week": week_start,
            "label_week": None,
            **_feature_checksums(dataset.features_at(row)),
        }
        stored_row = patches.setdefault(tuple(center.values())[:3], new_row)
        stored_row.update(label=row["label"], label_week=week_start)
    return patches.values()


def validation_list_evaluation(dataset):
    for row in _labeled_points(
        dataset, "(SELECT * FROM points WHERE list_name LIKE '%valid%')"
    ):
        p = dataset.p_at(row)
        yield {
            **row,
            "p": p,
            "outcome": (("tn", "fp"), ("fn", "tp"))[row["label"]][int(p > 0.5)],
        }


def segment_scoring(dataset):
    for row in _segment_cells(dataset):
        yield {
            **row,
            "p": dataset.p_at(row),
            "prediction": int(dataset.p_at(row) > 0.5),
        }


def segment_heatmap(dataset):
    cells = _segment_cells(
        dataset, "(SELECT * FROM grid WHERE i < n_x - 1 AND j < n_y - 1)"
    )
    for row in cells:
        segment_id, i, j, _, x, y = row.values()
        max_score = max(
            dataset.p_at(cell) for cell in cells if cell["segment_id"] == segment_id
        )
        bbox = {"x_from": x, "y_from": y, "x_to": x + 299, "y_to": y + 299}
        color_scale = {"z": dataset.p_at(row), "z_min": -max_score, "z_max": max_score}
        yield {"segment_id": segment_id, "i": i, "j": j, **bbox, **color_scale}


def heatmap_overlay(dataset):
    def thumbnail_indices(center):
        return [
            pixel // 50
            for pixel in range(center - 149, center + 150)
            if pixel % 50 == 25
        ]

    for row in _segment_cells(dataset):
        for x, y in itertools.product(
            thumbnail_indices(row["x_center"]), thumbnail_indices(row["y_center"])
        ):
            pixel = _thumbnail_pixel(dataset, row["pid"], x, y)
            yield {"segment_id": row["segment_id"], **pixel, "p": dataset.p_at(row)}


def stream_segment_scoring(dataset):
    cells = _segment_cells(dataset)
    for row in dataset.rows("SELECT segment_id FROM scoring_segments"):
        scores = [
            dataset.p_at(cell)
            for cell in cells
            if cell["segment_id"] == row["segment_id"]
        ]
        stats = {
            f"p_{agg.__name__}": agg(scores) if scores else None
            for agg in (np.min, np.mean, np.max)
        }
        yield {**row, "accepted": bool(scores), "n_cells": len(scores), **stats}


def whole_slide_scoring(dataset):
    for pid, tiles in dataset.slides.items():
        for i, j in _overlapping_cells(tiles, 299):
            row = {
                "pid": pid,
                "i": i,
                "j": j,
                "x_center": 299 * i + 149,
                "y_center": 299 * j + 149,
            }
            yield {**row, "p": dataset.p_at(row)}


def slide_header_scan(dataset):
    tag_ids = {"width": 256, "height": 257, "tile_width": 322, "tile_height": 323}
    for row in dataset.rows("SELECT * FROM slide_uploads"):
        levels, _ = read_tiff(row["file_bytes"])
        yield {
            "upload_id": row["upload_id"],
            "size_bytes": len(row["file_bytes"] or b""),
            "header_ok": bool(levels),
            **{name: levels and levels[0][tag][0] for name, tag in tag_ids.items()},
            "n_levels": levels and len(levels),
        }


def slide_tiling(dataset):
    for pid, (upload_id, image) in dataset.scans.items():
        rgba = np.pad(image, ((0, 0), (0, 0), (0, 1)), constant_values=255)
        for tx, ty, tile in _split_into_blocks(rgba, 64):
            key = {"pid": pid, "tx": tx, "ty": ty}
            yield {**key, "upload_id": upload_id, "rgba_sha256": _pixel_sha256(tile)}


def stream_slide_tiling(dataset):
    for pid, (upload_id, image) in dataset.scans.items():
        sums = dict(zip(("sum_r", "sum_g", "sum_b"), image.sum(axis=(0, 1)).tolist()))
        n_tiles = len(list(_split_into_blocks(image, 64)))
        yield {"pid": pid, "upload_id": upload_id, "n_tiles": n_tiles, **sums}


def new_slide_scoring(dataset):
    for pid, (upload_id, image) in dataset.scans.items():
        for i, j, patch in _split_into_blocks(image, 299):
            center = {"x_center": 299 * i + 149, "y_center": 299 * j + 149}
            p = dataset.probability(dataset.network(patch))
            yield {"pid": pid, "i": i, "j": j, "upload_id": upload_id, **center, "p": p}


def upload_patch_features(dataset):
    ctes = POINTS_CTE.replace("FROM coord_lines", "FROM upload_coord_lines")
    query = f"WITH {ctes} SELECT line_id, pid, x_center, y_center, label FROM training"
    for line_id, pid, x, y, label in dataset.db.sql(query).fetchall():
        if pid in dataset.scans:
            upload_id, image = dataset.scans[pid]
            features = dataset.network(window(image, x - 149, y - 149, 299))
            point = {"x_center": x, "y_center": y, "label": label, "features": features}
            yield {"line_id": line_id, "pid": pid, "upload_id": upload_id, **point}


def _upload_segments(dataset):
    valid_rows = dataset.rows(
        "SELECT * FROM upload_segments WHERE x_min < x_max AND y_min < y_max"
    )
    return [
        (row, *dataset.scans[row["pid"]])
        for row in valid_rows
        if row["pid"] in dataset.scans
    ]


def upload_segment_heatmap(dataset):
    for row, upload_id, image in _upload_segments(dataset):
        xs, ys = (
            range(row[f"{axis}_min"], row[f"{axis}_max"], 299)[:-1] for axis in "xy"
        )
        scores = {
            (x, y): dataset.probability(
                dataset.network(window(image, x - 149, y - 149, 299))
            )
            for x, y in itertools.product(xs, ys)
        }
        for (x, y), z in scores.items():
            cell = {"segment_id": row["segment_id"], "i": xs.index(x), "j": ys.index(y)}
            bbox = {"x_from": x, "y_from": y, "x_to": x + 299, "y_to": y + 299}
            max_score = max(scores.values())
            yield {
                **cell,
                "upload_id": upload_id,
                **bbox,
                "z": z,
                "z_min": -max_score,
                "z_max": max_score,
            }


def stored_level_views(dataset):
    files = {
        row["upload_id"]: row["file_bytes"]
        for row in dataset.rows("SELECT * FROM slide_uploads")
    }
    for (row, upload_id, image), level in itertools.product(
        _upload_segments(dataset), range(6)
    ):
        data, downsampled = files[upload_id], downsample(image, 2**level)
        matching_ifds = [
            ifd
            for ifd in read_tiff(data)[0]
            if ifd[257] + ifd[256] == downsampled.shape[:2]
        ]
        stored_images = [
            decoded
            for tags in matching_ifds
            if (decoded := _decode_image(data, tags)) is not None
        ]
        view = window(
            [*stored_images, downsampled][0],
            row["x_min"] >> level,
            row["y_min"] >> level,
            4000,
        )
        key = {"segment_id": row["segment_id"], "zoom_level": level}
        yield {
            **key,
            "upload_id": upload_id,
            "from_file": bool(stored_images),
            **_pixel_statistics(view),
        }


def tissue_segments(dataset):
    neighbor_offsets = (0, 1), (1, 0), (0, -1), (-1, 0)
    for pid, tiles in dataset.slides.items():
        for island_no, island in enumerate(
            connected_components([(ty, tx) for tx, ty in tiles], neighbor_offsets), 1
        ):
            ys, xs = zip(*island)
            x_bounds = {"x_min": 64 * min(xs), "x_max": 64 * max(xs) + 64}
            y_bounds = {"y_min": 64 * min(ys), "y_max": 64 * max(ys) + 64}
            yield {
                "pid": pid,
                "island_no": island_no,
                "n_tiles": len(island),
                **x_bounds,
                **y_bounds,
            }


def tumor_regions(dataset):
    segments = defaultdict(dict)
    for row in dataset.rows("SELECT * FROM scores WHERE p > 0.5"):
        segments[row["segment_id"]][row["i"], row["j"]] = row["p"]
    for segment_id, cells in segments.items():
        for region in connected_components(
            cells, list(itertools.product((-1, 0, 1), repeat=2))
        ):
            (i_values, j_values), scores = zip(*region), [
                cells[cell] for cell in region
            ]
            yield {
                "segment_id": segment_id,
                **dict(zip(("first_i", "first_j"), region[0])),
                "n_cells": len(region),
                "last_i": max(i_values),
                "min_j": min(j_values),
                "max_j": max(j_values),
                "p_max": max(scores),
                "p_mean": np.mean(scores),
            }
