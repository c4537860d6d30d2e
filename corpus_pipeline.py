"""Pipeline that turns a table of raw documents into shuffled, sharded training data.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input schema and column values, so extra columns pass through
regardless of name. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microtome.cli import main
from microtome.llm.decontamination import drop_leaks
from microtome.llm.frames import stash_columns, restore_columns
from microtome.llm.language import fit_language_model, identify_language
from microtome.llm.mixing import mix_sources
from microtome.llm.sharding import assign_shards
from microtome.llm.simhash import drop_near_duplicates
from microtome.llm.tables import read_corpus
from microtome.sources.signatures import signature, source_files
from microtome.sources.table import Table
from microtome.workspace import resolve_output_folder

MIN_LANGUAGE_SCORE = 0.5
N_SHARDS = 40


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by language, using a model trained on the labelled documents.

    Drops null texts, texts with no letters, and texts whose top language probability is below
    ``MIN_LANGUAGE_SCORE``. The filter ignores a document's own label, null or not, and treats
    duplicate rows identically. If no document is labelled, every text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(stash_columns(docs, text=F.col("text")), model)
    return restore_columns(scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id (nulls last) in each group.

    Null and empty texts form a single duplicate group.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least 80 percent of a benchmark item's 5-word shingles.

    The filter depends only on the text: null and empty texts are kept, and duplicate rows are
    treated identically.
    """
    return drop_leaks(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to a shuffled mix of the same size, weighting each source by ``sqrt(size)``.

    A document sampled several times yields that many identical rows. Null is treated as a separate
    source, and each row is sampled independently, including duplicates and rows with a null id.
    """
    required_columns = {name: F.col(name) for name in ("doc_id", "source", "text")}
    return restore_columns(mix_sources(stash_columns(docs, **required_columns)), docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Copies of a document get the same shard but distinct slots, as do rows with a null id.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as a Parquet table.

    Rerunning with the same ``out_dir`` skips completed stages unless the input has changed.
    """
    output_dir = resolve_output_folder(spark, "corpus_pipeline", out_dir)
    docs = read_corpus(spark, sf_dir)
    input_files = map(source_files, (docs, read_corpus(spark, sf_dir, "benchmark")))
    lineage_signature = signature(*input_files, MIN_LANGUAGE_SCORE, N_SHARDS)
    for name, stage in STAGES:
        lineage_signature = signature(lineage_signature, name)
        stage_table = Table(spark, f"{output_dir}/{name}", made_from=lineage_signature)
        if not stage_table.exists():
            stage_table.overwrite(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    main(offered={"run": run})
