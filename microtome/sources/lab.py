"""The lab's input tables. Explicit schemas avoid a schema inference job when a table is read."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "coord_lines": "line_id bigint, list_name string, line_text string, delivered_at timestamp",
    "slide_files": "file_path string, file_name string, size_bytes bigint, modified_at timestamp",
    "slide_tiles": "pid string, tx int, ty int, rgba binary, exported_at timestamp",
    "slide_uploads": "upload_id bigint, file_name string, file_bytes binary, uploaded_at timestamp",
    "view_requests": (
        "view_id bigint, pid string, x int, y int, zoom_level int, width int, height int"
    ),
    "scoring_segments": (
        "segment_id bigint, pid string, x_min int, x_max int, y_min int, y_max int,"
        " requested_at timestamp"
    ),
    "cell_scores": (
        "score_id bigint, segment_id bigint, pid string, x_center int, y_center int,"
        " i_j string, p float, scored_at timestamp"
    ),
    "patch_vectors": (
        "vector_id bigint, experiment string, pid string, x_center int, y_center int,"
        " label int, features array<float>, stored_at timestamp"
    ),
    "tuning_trials": (
        "trial_id bigint, search_id bigint, max_iter int, log_reg double,"
        " log_elastic_net double, trial_status string, loss double, finished_at timestamp"
    ),
    "net_filters": "filter_no bigint, bias float, weights array<float>",
    "stored_models": "model_name string, intercept double, coefficients array<double>",
}
SCHEMAS["upload_coord_lines"] = SCHEMAS["coord_lines"]
SCHEMAS["upload_segments"] = SCHEMAS["scoring_segments"]


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_input_path(data_dir, name))
