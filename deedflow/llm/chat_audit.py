"""Audit chat examples to verify that they contain every turn and train on each reply once."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, extract_loss_text

_AUDIT_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_examples long"
)
_COUNT_FIELDS = ("n_turns", "loss_chars", "formatted_chars")
_BATCH_ROWS = 4096


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Summarize the output of :func:`~deedflow.llm.chat.expand_replies` per ``conv_id``.

    ``n_turns`` and ``turns_sha256`` cover the turns of the last example, each serialized as its
    role and text with a newline after each. ``loss_chars`` and ``loss_sha256`` cover the loss text
    of all ``n_examples`` in order, and ``formatted_chars`` is the total length of the examples.

    Hashing is order-dependent, so each conversation's parts are streamed through a single task.
    They are parsed before the shuffle and never need to be in memory all at once.
    """
    is_last = col("example") == col("n_examples") - 1
    turns = when(is_last, template.parse(col("text"))).otherwise(array())
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parts_df = examples_df.withColumns(
        {"turns": turns, "trained": extract_loss_text(template)}
    ).select(
        *("conv_id", "example", "part", "n_examples"),
        array_join(lines, "").cast("binary").alias("said"),
        col("trained").cast("binary"),
        size("turns").alias("n_turns"),
        length("trained").alias("loss_chars"),
        length("text").alias("formatted_chars"),
    )
    schema = StructType(
        [examples_df.schema["conv_id"], *StructType.fromDDL(_AUDIT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        parts_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "example", "part")
        .mapInArrow(lambda batches: _audit_batches(batches, arrow_schema), schema)
    )


def _audit_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    conversations = groupby(parts, itemgetter("conv_id", "n_examples"))
    audits = (
        {
            "conv_id": conv_id,
            "n_examples": n_examples,
            **_summarize_conversation(conv_parts),
        }
        for (conv_id, n_examples), conv_parts in conversations
    )
    while rows := list(islice(audits, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


def _summarize_conversation(parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    counts = dict.fromkeys(_COUNT_FIELDS, 0)
    for part in parts:
        turns_hash.update(part["said"])
        loss_hash.update(part["trained"])
        for name in _COUNT_FIELDS:
            counts[name] += part[name]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
