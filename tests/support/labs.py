"""Builders for small test datasets. All rows, including the corrupt ones, are synthetic."""

import zlib
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from microtome.sources.lab import SCHEMAS, get_input_path
from tests.support.tiffs import build_tiff

NAN, INF = float("nan"), float("inf")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BOM_PREFIXED_ID = "\N{ZERO WIDTH NO-BREAK SPACE}marked"
SPECIAL_CHARS_ID = 'a "b"/c=%2f *?[x]{y}' + "é" * 200
BASE_TIMESTAMP = datetime(2024, 3, 4, tzinfo=UTC)


def at(days=0, minutes=0, micros=0):
    return BASE_TIMESTAMP + timedelta(days=days, minutes=minutes, microseconds=micros)


def write_dataset(folder, **tables):
    """Write the input tables as Parquet.

    Omitted tables are empty, except for the network filters and stored models, which have defaults.
    """
    folder.mkdir(parents=True, exist_ok=True)
    tables = _make_static_tables() | tables
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), get_input_path(folder, name))
    return str(folder)


def add_row_ids(rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_edge_case_tables():
    """Build rows for every non-static input table, covering the edge cases its jobs must handle."""
    rng = np.random.default_rng(7)
    return {
        "coord_lines": _make_coord_lines(rng),
        "slide_files": _make_files(),
        "slide_tiles": _make_tiles(rng),
        "slide_uploads": _make_uploads(rng),
        "view_requests": _make_views(),
        "scoring_segments": _make_segments(),
        "cell_scores": _make_cell_scores(rng),
        "patch_vectors": _make_patch_vectors(rng),
        "tuning_trials": _make_trials(),
        "upload_coord_lines": _make_upload_lines(),
        "upload_segments": _make_upload_segments(),
    }


def _make_static_tables():
    rng = np.random.default_rng(3)

    def make_weights(count, scale):
        return (rng.integers(-64, 65, count) / scale).tolist()

    return {
        "net_filters": [
            (filter_no, filter_no / 8, make_weights(16875, 4096))
            for filter_no in (7, -2, 3, 5)
        ],
        "stored_models": [
            ("slide_lr", -0.25, make_weights(256, 512)),
            ("archive_lr", 0.0, make_weights(64, 64)),
            ("flat", 0.0, [0.0] * 64),
            ("it's coarse", 1e6, [2.0**-20] + [0.0] * 63),
        ],
    }


def _make_coord_lines(rng):
    lines = [
        f"{BOM_PREFIXED_ID},1,2",
        "Edge,0,0",
        "EDGE, +0 ,-000",
        "edge,-149,5",
        "edge,-150,5",
        "edge,999999999,-999999999",
        "Prép,4100,4090",
        "PRÉP,4100,4090",
        " edge,5,5",
        '"edge",5,5',
        "#edge,5,5",
        " ,5,5",
        "bare,10,10",
        "gone,7,7",
        "old,-1,300",
        f"{SPECIAL_CHARS_ID},70,70",
        "far,64000030,64000030",
        None,
        "",
        "   ",
        "\t",
        "slide,x,y",
        ",1,2",
        "edge,1",
        "edge,1,2,",
        "edge,1.5,2",
        "edge,1234567890,2",
        "edge,\t1,2",
        "edge,1,\N{FULLWIDTH DIGIT TWO}",
        "edge,1,2\N{LINE SEPARATOR}",
        '"a,b",1,2',
        "edge,1,2" * 30000,
    ]
    rows = [
        ("normal_train.txt", line, at(k % 4 * 7, k)) for k, line in enumerate(lines)
    ]
    rows += [
        ("tumor_train.txt", line, at(14 - k, 0)) for k, line in enumerate(lines[1:8])
    ]
    rows += [
        ("tumor_train.txt", "edge,100,100", at(7, 0, micros)) for micros in (-1, 0, 0)
    ]
    rows += [("normal_train.txt", "edge,100,100", at(7))]
    for name in (
        "normal_train.txt",
        "tumor_train.txt",
        "normal_valid.txt",
        "tumor_valid.txt",
    ):
        rows += [
            (name, f"edge,{x},{y}", at(3)) for x, y in rng.integers(-100, 1300, (6, 2))
        ]
    rows += [("Tumor_train.txt", "edge,1,2", at()), ("accents.txt", "é" * 200, at())]
    rows += [("blank.txt", None, at())] * 120
    return add_row_ids(rows)


def _make_files():
    names = [
        *(
            "Edge.tif",
            "EDGE.TIF",
            "edge.tif",
            "PRÉP.Tif",
            "bare.tif",
            "Far.tif",
            "snake.tif",
        ),
        *(
            f"{SPECIAL_CHARS_ID}.tif",
            ".tif",
            "motif.tif.tif",
            "gone.tiff",
            "gone.tif.md5",
            "gone.tif/",
        ),
        "gone.tif\n",
    ]
    return [
        (f"/lab/{name}", name, k * 125_000_000, at(min(k, 1) * 3))
        for k, name in enumerate(names)
    ]


def _make_tiles(rng):
    tile_keys = [
        ("edge", tx, ty) for tx in range(5) for ty in range(4) if (tx, ty) != (1, 1)
    ]
    tile_keys += [("edge", tx, ty) for tx in range(14, 19) for ty in range(15, 18)]
    tile_keys += [("prép", tx, ty) for tx in range(62, 66) for ty in range(62, 66)]
    tile_keys += [("snake", tx, ty) for tx in (511, 512) for ty in (510, 511, 512, 514)]
    tile_keys += [
        ("snake", 513, 513),
        ("Edge", 0, 0),
        ("", 3, 1),
        (SPECIAL_CHARS_ID, 1, 1),
    ]
    tile_keys += [
        ("far", 1_000_000, 1_000_000),
        ("far", 0, 1_000_000),
        ("unlisted", 2, 2),
    ]
    minutes = np.cumsum(rng.choice([0, 1, 30, 31], len(tile_keys))).tolist()
    rows = [(*key, rng.bytes(16384), at(0, m)) for key, m in zip(tile_keys, minutes)]
    rows += [
        ("edge", 1, 1, bytes(100), at(9)),
        ("edge", 9, 9, bytes(16385), at(9, 30, 1)),
    ]
    rows += [("broken", 0, 0, None, at()), ("dark", 4, 4, bytes(16384), at())]
    rows += rows[:3] * 4 + rows[-2:] + rows[3:4] * 20
    return [rows[k] for k in rng.permutation(len(rows))]


def _make_uploads(rng):
    def make_scan(width=70, height=40, **kwargs):
        return build_tiff(rng.integers(0, 256, (height, width, 3), np.uint8), **kwargs)

    return add_row_ids(
        [
            ("Big.tif", make_scan(330, 200, levels=3), at(1)),
            ("wide.tif", make_scan(2100, 20, order=">", tile=(240, 16)), at(5)),
            ("dot.tif", make_scan(1, 1), at(1)),
            ("empty.tif", b"", at(1)),
            ("null.tif", None, at(1)),
            ("text.tif", b"not an image at all", at(1)),
            ("BIG.TIF", make_scan(299, 64, order=">", tile=(48, 80)), at(2)),
            (f"../{SPECIAL_CHARS_ID}.tif", make_scan(), at(1)),
            ("named.tiff", make_scan(), at(1)),
            ("predictor.tif", make_scan(tags={317: [2]}), at(1)),
            ("jpeg.tif", make_scan(tags={259: [7]}), at(1)),
            ("strips.tif", make_scan(tags={322: None}), at(1)),
            ("loop.tif", make_scan(loop=True), at(1)),
            ("outside.tif", make_scan(20, 20, tags={325: [1 << 20]}), at(1)),
            ("big.tif", make_scan()[:-3], at(3)),
            ("big.tif", make_scan(spoil=lambda data: data[::-1]), at(4)),
            ("big.tif", make_scan(spoil=lambda data: zlib.compress(b"short")), at(4)),
            ("wide.tif", make_scan(), at(4)),
            ("dot.tif", make_scan(65, 300), at(1)),
            ("Levels.tif", _make_scan_with_corrupt_level(), at(1)),
            (
                "speck.tif",
                build_tiff(np.full((1, 2, 3), 200, np.uint8), levels=2),
                at(1),
            ),
        ]
    )


def _make_scan_with_corrupt_level():
    image = np.random.default_rng(5).integers(0, 256, (301, 615, 3), np.uint8)
    return build_tiff(image, levels=4, spoil=lambda data: data[::-1], spoiled_level=2)


def _make_upload_lines():
    lines = (
        "LEVELS,300,150",
        "levels,300,150",
        "levels,-149,0",
        "big,298,63",
        "wide,2099,-200",
    )
    lines += "dot,999999999,0", "empty,1,1", "nobody,1,1", "levels,1", None
    list_names = "normal_train.txt", "tumor_train.txt", "tumor_valid.txt"
    return add_row_ids([(name, line, at(-9)) for name in list_names for line in lines])


def _make_upload_segments():
    rows = [("levels", -7, 900, 5, 700)] * 2 + [("levels", 259, 260, -3900, 0)]
    rows += [
        ("wide", -2001, 600, 3, 400),
        ("dot", 64, 999, 299, 999),
        ("big", 299, 999, 0, 999),
    ]
    rows += [
        ("levels", INT_MIN, INT_MIN + 400, INT_MAX - 400, INT_MAX),
        ("levels", 9, 0, 0, 9),
    ]
    rows += [(pid, 0, 600, 0, 300) for pid in ("speck", "Levels", "empty", None)]
    return add_row_ids([(*row, at()) for row in rows])


def _make_views():
    rows = [("edge", -70, -3, level, 200, 150) for level in range(-1, 8)]
    rows += [("prép", 4000, 4001, level, 130, 90) for level in (0, 0, 1, 2, 6)]
    rows += [("edge", -1500, -1100, 0, 4000, 4000), ("edge", 63, 63, 0, 1, 1)]
    rows += [
        ("edge", 0, 0, 0, 4001, 1),
        ("edge", 0, 0, 0, 0, 5),
        ("edge", 0, 0, 99, 5, -5),
    ]
    rows += [
        ("edge", INT_MAX, INT_MIN, 0, 9, 9),
        ("far", 63_999_990, 64_000_000, 6, 9, 9),
    ]
    rows += [
        (pid, 60, 60, 0, 20, 20)
        for pid in ("nobody", "broken", "", SPECIAL_CHARS_ID, None)
    ]
    rows += [
        ("edge", None, 0, 0, 5, 5),
        ("snake", 0, 0, None, 5, 5),
        ("edge", 0, 0, 0, 5, None),
    ]
    return add_row_ids(rows)


def _make_segments():
    rows = [
        ("old", -299, 1197, 0, 897),
        ("old", 0, 299, 0, 1500),
        ("old", 0, 598, 0, 598),
        ("long", 0, 299 * 520, 0, 299 * 3),
        ("old", 500, 0, 0, 500),
        ("old", 0, 600, 0, 600),
        ("edge", -200, 700, -10, 400),
        ("edge", -200, 700, -10, 400),
        ("edge", 900, 901, 800, 1400),
        ("prép", 3900, 4499, 3900, 4200),
        ("bare", 0, 600, 0, 600),
        ("edge", INT_MIN, INT_MIN + 400, INT_MAX - 400, INT_MAX),
        ("Edge", 0, 300, 0, 300),
        ("edge", 5, 5, 0, 300),
        ("edge", 0, None, 300, 0),
        (None, 0, 300, 0, 300),
    ]
    return add_row_ids([(*row, at(k)) for k, row in enumerate(rows)])


def _make_cell_scores(rng):
    def make_score(segment_id, i, j, p, timestamp=at(), pid="old", cell_key=None):
        return (
            segment_id,
            pid,
            299 * (i % 1000) - 299,
            299 * (j % 1000),
            cell_key or f"{i}_{j}",
            p,
            timestamp,
        )

    cells = [(i, j) for i in range(6) for j in range(3) if (i, j) != (2, 1)]
    rows = [
        make_score(1, i, j, rng.integers(0, 9) / 8, at(0, 20 * i)) for i, j in cells
    ]
    rows += [
        make_score(1, 0, 0, 1.0, at(1)),
        make_score(1, 0, 0, 0.25, at(1), cell_key="000_00"),
    ]
    rows += [make_score(1, 0, 1, p, at(2)) for p in (None, NAN, INF, -0.5, 1.5)]
    rows += [
        make_score(1, 2, 1, NAN),
        make_score(1, 0, 2, 0.875, at(-3)),
        make_score(1, 6, 0, 1.0),
    ]
    malformed_keys = "1_", "1-1", " 1_1", "1_1_1", "-1_1", "1_1\n", "1234567890_1"
    rows += [make_score(1, 1, 1, 1.0, at(5), cell_key=key) for key in malformed_keys]
    rows += [
        (1, "old", 0, 0, None, 0.5, at()),
        make_score(1, 999_999_999, 999_999_999, 0.75),
    ]
    rows += [make_score(2, 0, j, 0.5) for j in range(3)]
    rows += [
        make_score(3, i, j, -0.0 if i + j < 2 else 1.0, at(i))
        for i in (0, 1)
        for j in (0, 1)
    ]
    rows += [make_score(4, i, i % 2, 0.75, pid="long") for i in range(120, 520)]
    rows += [make_score(4, i, 2, 0.125, pid="long") for i in range(100, 140)]
    rows += [
        make_score(5, 0, 0, 0.75),
        make_score(6, 9, 9, 0.75),
        make_score(99, 0, 0, 0.75, pid="deleted"),
    ]
    rows = add_row_ids(rows)
    rows += rows[:25] * 2
    return [rows[k] for k in rng.permutation(len(rows))]


def _make_patch_vectors(rng):
    def make_features(label):
        return (rng.integers(0, 32, 63) / 16 + label / 2).tolist() + [0.1]

    experiments = (
        "base",
        "Base",
        "",
        "007",
        "7",
        SPECIAL_CHARS_ID,
        "__HIVE_DEFAULT_PARTITION__",
    )
    rows = [
        (
            experiments[k % 7],
            f"slide{k % 9}",
            k % 5,
            k % 4,
            k % 2,
            make_features(k % 2),
            at(k % 11),
        )
        for k in range(240)
    ]
    valid_vector = make_features(0)
    invalid_vectors = [
        None,
        [],
        valid_vector[:63],
        valid_vector + [0.0],
        *[[v] + valid_vector[1:] for v in (None, NAN, INF, -INF)],
    ]
    rows += [
        ("faulty", "slide0", 0, 0, 1, vector, at(20)) for vector in invalid_vectors
    ]
    rows += [
        ("base", "slide0", 0, 0, label, valid_vector, at(20)) for label in (None, -1, 2)
    ]
    rows += [
        ("base", f"slide{k % 3}", 9, 9, k % 2, [0.0] * 64, at(1)) for k in range(40)
    ]
    rows += [
        ("half", "Slide0", k, 0, int(k < 3), make_features(0), at(2)) for k in range(20)
    ]
    return add_row_ids(rows)


def _make_trials():
    rows = [(1, None, "ok", -0.5), (1, 20, "ok", -0.75), (1, 10, "ok", -0.75)]
    rows += [(1, 10, "fail", -1.0)]
    rows += [(2, 10, "ok", loss) for loss in (None, NAN, -INF)] + [(2, 10, "OK", -0.5)]
    rows += [(3, 10, "ok", -(k % 5) / 8) for k in range(12)]
    rows += [(4, 10, "ok", -0.5)] * 7
    rows = add_row_ids(
        [
            (search_id, max_iter, -k / 16, -1 - k / 16, status, loss, at(0, -k % 3))
            for k, (search_id, max_iter, status, loss) in enumerate(rows)
        ]
    )
    return rows + rows[:2] + rows[-1:]
