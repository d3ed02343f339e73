"""Corpus pipeline: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last return documents with the same columns as their input.

All stages handle edge cases consistently. Null text is treated as empty, and text is never
truncated. Empty texts count as near duplicates of each other, as do repeated rows, so only one is
kept. Ties on null or equal IDs are broken by text, with null IDs sorted last. A null source is
treated as a separate source. Extra columns pass through regardless of name, and empty input
produces empty output.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm import mixing, phrase_index, quality, queries, simhash
from deedflow.llm.frames import use_small_batches
from deedflow.sources.folders import scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``."""
    use_small_batches(spark)
    features_df = quality.measure(queries.read_table(spark, sf_dir, "documents"))
    with scratch(spark) as materialize:
        # Materialize so feature extraction and training don't each hold a Python worker per task.
        model = queries.fit_quality_model(spark, sf_dir, materialize(features_df))
    return quality.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate group."""
    use_small_batches(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    use_small_batches(spark)
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return phrase_index.drop_contaminated(docs, benchmark_df, queries.BENCHMARK_WINDOW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target weight."""
    plan = mixing.plan_mix(
        docs, queries.SOURCE_WEIGHTS, max_repeats=queries.MAX_REPEATS
    )
    return mixing.apply_mix(docs, plan)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one token record per row, including duplicates, and return a read-back audit."""
    use_small_batches(spark)
    return queries.write_and_audit(docs, output_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write token files to a new directory.

    ``output_dir`` defaults to a subdirectory of ``spark.checkpoint.dir``. Each stage reads its
    input from Parquet on shared storage, so losing an executor never recomputes an earlier stage.
    Each intermediate table is deleted as soon as the next one is written.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with ExitStack() as previous_stack:
        for _, stage in transform_stages:
            with ExitStack() as current_stack:
                materialize = current_stack.enter_context(scratch(spark))
                docs = materialize(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return write_stage(spark, docs, sf_dir, output_dir)
