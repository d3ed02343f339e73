"""Queries that run each operator with production settings on a full table in an input directory.

Each query returns an audit table that reports the operator's results as ids, counts and digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    lower,
    lpad,
    octet_length,
    sequence,
    sha2,
    size,
    struct,
    transform,
)

from deedflow.llm import (
    chat,
    language,
    mixing,
    phrase_index,
    pii,
    quality,
    simhash,
    url_rules,
)
from deedflow.llm.chat_audit import audit_examples
from deedflow.llm.neighbors import BallForest, quantize
from deedflow.llm.records import TokenRecords
from deedflow.sources.folders import new_scratch_path, stored

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
BENCHMARK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    ("com", "/", url_rules.ALLOW),
    ("example.com", "/en/", url_rules.BLOCK),
    ("www.example.com", "/en/", url_rules.ALLOW),
    ("net", "/es/", url_rules.BLOCK),
    ("net", "/fr/", url_rules.BLOCK),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def audit_chat_examples(turns: DataFrame) -> DataFrame:
    """Compute digests of each conversation's turns and training text from its examples."""
    return audit_examples(chat.expand_replies(turns, keep_unanswered=True))


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    index = phrase_index.PhraseIndex.build(read_table(spark, data_dir, "documents"))
    benchmark_items = read_table(spark, data_dir, "benchmark")
    sorted_item_ids = array_sort(col("item_ids").cast("array<string>"))
    return phrase_index.measure_contamination(
        index, benchmark_items, BENCHMARK_WINDOW
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def audit_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of those marked ``certain``."""

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        return _array_size(F.filter("certain", lambda span: span.kind == kind)).alias(
            f"n_{kind}"
        )

    return (
        pii.detect_pii(read_table(spark, data_dir, "documents"))
        .withColumn("certain", F.filter("spans", lambda span: span.certain))
        .select(
            "doc_id",
            *map(count_certain_spans, ("email", "ip", "card", "phone")),
            sha2(serialize_spans(col("certain")), 256).alias("base_sha256"),
            serialize_spans(col("spans")).alias("spans"),
        )
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule in :data:`URL_RULES` and the verdict for each page."""
    rule_structs = F.array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    pages = read_table(spark, data_dir, "pages")
    return url_rules.apply_url_rules(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, SOURCE_WEIGHTS, max_repeats=MAX_REPEATS)
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    exploded_plan = plan.withColumn("row", explode(sequence(lit(1), "rows")))
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def find_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by quantized inner product.

    Self-matches are excluded.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return BallForest.build(vectors).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def fit_quality_model(
    spark: SparkSession, data_dir: str, features_df: DataFrame
) -> quality.QualityModel:
    """Fit a model to predict ``labels.quality``, holding out one of five folds."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, of=5))
    return quality.fit(
        features_df, train_labels.select("doc_id", col("quality").alias("label"))
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    features_df = stored(quality.measure(read_table(spark, data_dir, "documents")))
    score = fit_quality_model(spark, data_dir, features_df).score("statistics")
    scored_df = features_df.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4).alias("held_out")
    prediction = language.fit(docs.filter(~held_out)).predict("text").alias("guess")
    return docs.select("doc_id", held_out, prediction).select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    docs = read_table(spark, data_dir, "documents")
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    clusters = simhash.cluster_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token records and return each document's offset, token count and checksum."""
    return write_and_audit(read_table(spark, data_dir, "documents"))


def write_and_audit(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token records, then read them back and return an audit row for each.

    ``path`` defaults to a new directory under ``spark.checkpoint.dir``, and ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    path = path or new_scratch_path(docs.sparkSession)
    token_records = TokenRecords.write(
        docs, path, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_ID
    )
    return token_records.read(packed=True).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
