"""Hyperparameter search trials: sampling them and querying the trial log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microtome.functions.draws import seeded_uniform
from microtome.functions.vectors import is_finite
from microtome.operators.running import add_running_totals

# Search settings: trial count, seed, maximum iterations per fit, and the natural-log ranges of
# the regularization strength and the elastic-net mixing parameter.
N_TRIALS = 8
SEARCH_SEED = 43
MAX_ITER = 10
SEARCH_SPACE = {"log_reg": (-2.0, 0.0), "log_elastic_net": (-3.0, -1.0)}


def add_hyperparameters(trials_df: DataFrame) -> DataFrame:
    """Derive hyperparameters from their log-scale values and fill null ``max_iter`` values."""
    return trials_df.withColumns(
        {
            "max_iter": F.coalesce("max_iter", F.lit(MAX_ITER)),
            "reg_param": F.exp("log_reg"),
            "elastic_net_param": F.exp("log_elastic_net"),
        }
    )


def sample_trials(slots_df: DataFrame, seed: int = SEARCH_SEED) -> DataFrame:
    """Sample hyperparameters for each row, deterministically from the seed and the row's values."""
    samples = {
        name: seeded_uniform(seed, F.lit(name), *slots_df.columns, low=low, high=high)
        for name, (low, high) in SEARCH_SPACE.items()
    }
    return add_hyperparameters(
        slots_df.withColumns({"max_iter": F.lit(MAX_ITER), **samples})
    )


def _is_successful() -> Column:
    return (F.col("trial_status") == "ok") & is_finite(F.col("loss"))


def find_pending_slots(log_df: DataFrame, n_trials: int = N_TRIALS) -> DataFrame:
    """Return one (search_id, slot) row for each successful trial that a search still needs."""
    n_successful = F.count_distinct(F.when(_is_successful(), F.col("trial_id"))).alias(
        "done"
    )
    unfinished_df = (
        log_df.groupBy("search_id").agg(n_successful).filter(F.col("done") < n_trials)
    )
    slots = F.sequence(F.col("done").cast("int") + 1, F.lit(n_trials))
    return unfinished_df.select("search_id", F.explode(slots).alias("slot"))


def get_best_trials(log_df: DataFrame) -> DataFrame:
    """Return each search's successful trial with the lowest loss, breaking ties by lowest ID."""
    candidate = F.struct(
        "loss", "trial_id", "max_iter", "reg_param", "elastic_net_param"
    )
    searches_df = (
        add_hyperparameters(log_df.distinct())
        .groupBy("search_id")
        .agg(
            F.count("*").alias("n_trials"),
            F.count_if(_is_successful()).alias("n_successful"),
            F.min(F.when(_is_successful(), candidate)).alias("best"),
        )
    )
    best_fields = ("trial_id", "loss", "max_iter", "reg_param", "elastic_net_param")
    return searches_df.select("*", *[f"best.{name}" for name in best_fields]).drop(
        "best"
    )


def history(log_df: DataFrame) -> DataFrame:
    """Number the trials of each search in completion order and add the running minimum loss."""
    loss = F.when(_is_successful(), F.col("loss"))
    history_df = add_running_totals(
        log_df.distinct(),
        ["search_id"],
        ["finished_at", "trial_id"],
        sums={"trial_no": F.lit(1)},
        minima={"best_loss": loss},
    )
    return add_hyperparameters(history_df).select(
        "trial_id",
        "search_id",
        F.col("trial_no").cast("int"),
        "max_iter",
        "reg_param",
        "elastic_net_param",
        (0 - loss).alias("auc"),
        "best_loss",
    )
