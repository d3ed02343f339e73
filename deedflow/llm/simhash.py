"""Near-duplicate document detection with SimHash.

Similar texts get 64-bit fingerprints with a small Hamming distance; see Charikar, "Similarity
Estimation Techniques from Rounding Algorithms" (2002). Texts are scanned once. All later steps use
distinct fingerprints, so any number of exact duplicates adds only one row to the search.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from deedflow.llm import hamming
from deedflow.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    join_decisions,
    text_or_empty,
)
from deedflow.operators.components import connected_components
from deedflow.operators.joins import lookup
from deedflow.sources.folders import scratch, stored

_SEED = 42


def fingerprint(text: Column | str, shingle_size: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of ``shingle_size`` words
    is joined by spaces and hashed with XXH64. A bit is set if a strict majority of the hashes set
    it. Text with fewer words forms a single shingle. Null text or text without words returns 0.
    """
    if shingle_size < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_size) for text in texts], pa.int64()
        )

    return simhash(text_or_empty(text).cast("binary"))


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` per row.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Within
    each connected component, ``component_id`` is the minimum id and ``group`` is the minimum
    fingerprint. Texts without words are clustered like any others. Null ids are included, and
    ``component_id`` is null only if every id in the cluster is null. Duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stored(
        select_keyed_text(docs).select(
            *DOC_KEY_COLUMNS, fingerprint("text", shingle_size).alias("fingerprint")
        )
    )
    with scratch(docs.sparkSession) as materialize:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
        )
        edges = hamming.find_spanning_edges(
            nodes.select("fingerprint"), max_distance, materialize
        )
        roots = connected_components(edges, "fingerprint", "other").toDF(
            "fingerprint", "root"
        )
        group = coalesce("root", "fingerprint").alias("group")
        clusters = stored(
            lookup(nodes, roots, ["fingerprint"]).select(
                "fingerprint", "least_id", group
            )
        )
    component_ids = clusters.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup(
        fingerprints,
        lookup(clusters.drop("least_id"), component_ids, ["group"]),
        ["fingerprint"],
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, with all its columns.

    The row with the lowest id is kept, with nulls last and ties broken by text hash. If several
    rows have the same id and hash, an arbitrary one is kept.
    """
    members = stored(
        cluster_near_duplicates(docs, shingle_size, max_distance)
        .groupBy("group", *DOC_KEY_COLUMNS)
        .count()
    )
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOC_KEY_COLUMNS)
    representatives = members.groupBy("group").agg(F.min(sort_key).alias("first"))
    flagged = lookup(members, representatives, ["group"]).withColumn(
        "stays", sort_key == col("first")
    )
    duplicate_keys = stored(
        flagged.filter(~col("stays") | (col("count") > 1)).select(
            *DOC_KEY_COLUMNS, "stays"
        )
    )
    representative_copies = join_decisions(
        docs, duplicate_keys.filter("stays"), "left_semi"
    )
    return join_decisions(docs, duplicate_keys, "left_anti").union(
        representative_copies.dropDuplicates(["doc_id", "text"])
    )


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[i:] for i in range(min(shingle_size, len(words)))), strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])
