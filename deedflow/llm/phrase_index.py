"""A positional inverted index for detecting benchmark contamination in training text.

The index is partitioned by document. A *segment* covers a bounded batch of documents and has one
row per term with that term's positions. Posting list size, and therefore task size, does not grow
with the corpus, even for very frequent words.

Test items are indexed the same way. Joining the two indexes on the term gives each pair of training
and test segments only the posting lists it needs, without collecting to the driver.

A word is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    struct,
)

from deedflow.llm import arrays, postings
from deedflow.llm.frames import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    join_decisions,
    text_or_empty,
)
from deedflow.operators.joins import lookup
from deedflow.sources.folders import Materializer, scratch, stored

SEGMENT_BYTES = 12 * 2**20
TEST_SEGMENT_BYTES = 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Sentinel term for the row listing a segment's texts and start offsets. Real words are never empty.
_CATALOG_TERM = ""


@dataclasses.dataclass(frozen=True)
class PhraseIndex:
    """Materialized posting lists for a corpus. Build once and reuse across benchmarks."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        materialize: Materializer = stored,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PhraseIndex":
        """Index every word of every document. Texts over ``segment_bytes`` get a segment each."""
        texts = select_keyed_text(docs).select(
            struct(*DOC_KEY_COLUMNS).alias("owner"), "text"
        )
        return cls(materialize(_build_segments(texts, segment_bytes)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        """Load an index written by :meth:`save`."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the index as Parquet to ``path``, which must not already exist."""
        self.postings.write.parquet(path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        catalogs = self.postings.filter(col("term") == _CATALOG_TERM)
        return catalogs.select(inline("texts")).select("owner.*", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        segment_bytes: int = TEST_SEGMENT_BYTES,
    ) -> DataFrame:
        """Find document passages that match a phrase from a test item (``item_id``, ``text``).

        Phrases are an item's n-grams of ``window`` words. If the item is shorter or ``window`` is
        None, the whole item is one phrase. An item with no words has no phrases. A match is a
        minimal span containing the phrase's words in order, with at most ``slop`` other words in
        between.

        Overlapping matches for an item are merged into one passage with ``doc_id``, ``text_hash``,
        ``item_id``, the word positions ``start`` and ``end`` (exclusive), and whether any match was
        ``exact``. Duplicate documents and items produce duplicate passages.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError("window must be positive, and slop must not be negative")
        texts = items.select(
            col("item_id").alias("owner"), text_or_empty("text").alias("text")
        )
        test_postings = stored(_build_segments(texts, segment_bytes))
        test_postings = test_postings.toDF(
            "test_segment", "term", "test_gaps", "test_texts"
        )
        id_type = items.select("item_id").schema[0].dataType.simpleString()
        return (
            self.postings.join(test_postings, "term")
            .drop("term")
            .groupBy("segment", "test_segment")
            .applyInArrow(
                lambda posting_lists: _find_passages(posting_lists, window, slop),
                f"doc_id long, text_hash long, item_id {id_type}, "
                "start long, end long, exact boolean",
            )
        )


def measure_contamination(
    index: PhraseIndex, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Count the words in each indexed row covered by passages from :meth:`PhraseIndex.search`.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words in any passage) and the sorted,
    distinct ``item_ids``. A null text has no words. Items with a null id count towards ``n_hit``
    but are not listed. Rows with null or duplicate ids are each evaluated on their own text. With
    no items ``n_hit`` is 0, and with no documents the result is empty.
    """
    spans = array_sort(collect_set(struct("start", "end")))
    hits = (
        index.search(items, window, slop)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            _count_covered_words(spans).alias("n_hit"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return lookup(index.documents(), hits, DOC_KEY_COLUMNS).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        array_sort(coalesce("item_ids", array())).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows with any match from :meth:`PhraseIndex.search`, preserving all columns."""
    with scratch(docs.sparkSession) as materialize:
        passages = PhraseIndex.build(docs, materialize).search(items, window, slop)
        contaminated_keys = stored(passages.select(*DOC_KEY_COLUMNS).distinct())
    return join_decisions(docs, contaminated_keys, "left_anti")


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        n_added = max_end - greatest(acc.reach, span.start)
        return struct((acc.words + n_added).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("words"), zero.alias("reach"))
    return aggregate(sorted_spans, initial, merge_span).words


def _build_segments(texts: DataFrame, segment_bytes: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            arrays.split_batches(batches, segment_bytes), first_segment_id
        ):
            yield from _build_segment_rows(segment_id, batch)

    owner_type = texts.schema["owner"].dataType.simpleString()
    return texts.mapInArrow(
        index_partition,
        "segment long, term string, gaps binary, "
        f"texts array<struct<owner: {owner_type}, n_words: long>>",
    )


def _build_segment_rows(
    segment_id: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    words = arrays.split_words(pc.ascii_lower(batch["text"]), _SEPARATORS)
    entries = pa.StructArray.from_arrays(
        [batch["owner"], pa.array(np.diff(words.offsets))], ["owner", "n_words"]
    )
    catalog = arrays.to_list_array(entries, np.array([0, len(entries)]))
    text_starts = postings.encode(words.offsets, np.array([0, len(words.offsets)]))
    null_texts = pa.nulls(len(words.vocabulary), catalog.type)
    for terms, gaps, texts in (
        (pa.array([_CATALOG_TERM]), text_starts, catalog),
        (words.vocabulary, postings.build_posting_lists(words.codes), null_texts),
    ):
        columns = {"segment": np.full(len(terms), segment_id), "term": terms}
        yield pa.record_batch(columns | {"gaps": gaps, "texts": texts})


def _find_passages(posting_lists: pa.Table, window: int | None, slop: int) -> pa.Table:
    """Match one test segment against one training segment, using their shared terms' postings."""
    catalog = posting_lists.filter(posting_lists["texts"].is_valid())
    posting_lists = posting_lists.filter(posting_lists["texts"].is_null())
    doc_starts, _ = postings.decode(catalog["gaps"])
    item_starts, _ = postings.decode(catalog["test_gaps"])
    test_positions, test_offsets = postings.decode(posting_lists["test_gaps"])
    item_terms = np.full(item_starts[-1], postings.MISSING_TERM)
    item_terms[test_positions] = arrays.offsets_to_parent_indices(test_offsets)

    segment = postings.Segment(*postings.decode(posting_lists["gaps"]), doc_starts)
    item_indices, starts, ends, is_exact = segment.passages(
        item_terms, item_starts, window, slop
    )
    doc_indices = segment.text_at(starts)
    doc_keys = catalog["texts"][0].values.field("owner").take(doc_indices)
    return pa.table(
        {
            **{name: doc_keys.field(name) for name in DOC_KEY_COLUMNS},
            "item_id": catalog["test_texts"][0]
            .values.field("owner")
            .take(item_indices),
            "start": starts - doc_starts[doc_indices],
            "end": ends - doc_starts[doc_indices],
            "exact": is_exact.astype(bool),
        }
    )
