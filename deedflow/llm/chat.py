"""Training examples from conversations: one per assistant turn, with all earlier turns as context.

Only built-in expressions are used. Offsets count code points from 0, and ends are exclusive.
"""

import dataclasses
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    floor,
    lead,
    least,
    left,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from deedflow.operators.joins import drop_matching, lookup
from deedflow.operators.ordering import number_rows
from deedflow.sources.folders import stored

_CONTROL_STRING = re.compile(r"<[^<>\[\]\\]+>|\[[^<>\[\]\\]+\]")


@dataclasses.dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as ``opening``, role, ``separator``, text and ``closing``.

    These three and the ``reserved`` markers of other templates are control strings. Where one
    occurs in a role or a text, a backslash is put after its first character, and one more where it
    has some there already. So no text can pose as a turn, every text can be restored, and ordinary
    text stays as it is.

    A control string has the form ``<...>`` or ``[...]``, without further brackets or backslashes,
    so that two of them can never overlap.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|im_start|>",
        "<|im_end|>",
    )

    def __post_init__(self) -> None:
        if not all(map(_CONTROL_STRING.fullmatch, self.control_strings)):
            raise ValueError(
                "A control string is <...> or [...], without brackets or backslashes"
            )
        if len({self.opening, self.separator, self.closing}) < 3:
            raise ValueError("The opening, the separator and the closing must differ")

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All that :meth:`escape` hides."""
        return (self.opening, self.separator, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._start_of_control_string(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of :meth:`escape`."""
        return regexp_replace(text, self._start_of_control_string() + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of ``role`` and ``text``."""

        def turn(written: Column) -> Column:
            body = left(written, F.length(written) - len(self.closing))
            role, text = (
                substring_index(body, self.separator, side) for side in (1, -1)
            )
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.opening)), ""), turn
        )

    def _start_of_control_string(self) -> str:
        options = (
            rf"\{mark[0]}(?=\\*+{re.escape(mark[1:])})" for mark in self.control_strings
        )
        return rf"(?=[<\[])({'|'.join(options)})"


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_role: str = "assistant",
    keep_unanswered: bool = False,
    turns_per_part: int = 1024,
    examples_per_task: int = 64,
) -> DataFrame:
    """Turn rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per reply.

    An example has ``conv_id``, its number ``example`` from 0 among that conversation's
    ``n_examples``, the formatted ``text`` up to and including its reply, and the span from
    ``loss_start`` to ``loss_end`` that holds just the text of that reply. With ``keep_unanswered``,
    a conversation that does not end in a reply gets one more example, of all its turns and with an
    empty span, so that no turn is lost.

    A row holds at most ``turns_per_part`` turns. A longer example continues in further rows, whose
    texts follow each other by ``part`` from 0, and of which only the last can have a span that is
    not empty. So no task holds a whole conversation, however long. The examples together grow with
    the square of its length, and are dealt out to other tasks in runs of ``examples_per_task``.

    Turns go by ``turn``, null last, and then by role and text. Repeated rows are repeated turns.
    A null role or text is empty, and rows with a null ``conv_id`` are one conversation. Other
    columns are ignored, and no rows give no examples.
    """
    if min(turns_per_part, examples_per_task) < 1:
        raise ValueError("turns_per_part and examples_per_task must be positive")
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turns = turns.select(
        "conv_id", "turn", role, text, (role == trained_role).alias("is_reply")
    )
    parts = _format_parts(
        _split_into_parts(turns, turns_per_part, keep_unanswered),
        template,
        keep_unanswered,
    )
    runs = _expand_part_runs(parts, examples_per_task)
    in_place = runs.filter(col("first") == 0)
    dealt_out = runs.filter(col("first") > 0).repartition("conv_id", "part", "first")
    return (
        in_place.union(dealt_out)
        .select("*", posexplode("targets").alias("place", "target"))
        .select(
            "conv_id",
            (col("earlier") + col("first") + col("place")).alias("example"),
            (col("earlier") + col("uses")).alias("n_examples"),
            "part",
            left("text", col("target.end").cast("int")).alias("text"),
            "target.loss_start",
            "target.loss_end",
        )
    )


def extract_loss_text(template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """The unescaped text under the loss mask of an example."""
    length = col("loss_end") - col("loss_start")
    return template.unescape(substr("text", col("loss_start") + 1, length))


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), "role", "text"]


def _split_into_parts(
    turns: DataFrame, length: int, keep_unanswered: bool
) -> DataFrame:
    """Each turn with its ``part``, and how many examples end in ``earlier`` and ``later`` parts.

    Only conversations of several parts need their turns numbered, which a range sort does.
    """
    long = stored(turns.groupBy("conv_id").count().filter(col("count") > length))
    cut = number_rows(
        lookup(turns, long, ["conv_id"], "inner"), _turn_order(), within=["conv_id"]
    ).withColumn("part", floor((col("position") - 1) / length))

    is_last = col("position") == col("count")
    has_example = col("is_reply") | (is_last & lit(keep_unanswered))
    conversation = Window.partitionBy("conv_id")
    so_far = F.sum("own").over(conversation.orderBy("part"))
    around = (
        cut.groupBy("conv_id", "part")
        .agg(count_if(has_example).alias("own"))
        .withColumn("earlier", so_far - col("own"))
        .withColumn("later", F.sum("own").over(conversation) - so_far)
    )
    uncut = drop_matching(turns, long, ["conv_id"])
    uncut = uncut.withColumns(dict.fromkeys(("part", "earlier", "later"), lit(0)))
    return uncut.union(lookup(cut, around, ["conv_id", "part"]).select(*uncut.columns))


def _format_parts(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Each part formatted once, with the ``targets`` at which examples end in it."""
    role = template.escape(col("role"))
    body = template.escape(col("text"))
    header = concat(lit(template.opening), role, lit(template.separator))
    order = Window.partitionBy("conv_id", "part").orderBy(*_turn_order())
    length = F.length("header") + F.length("body") + len(template.closing)
    placed = (
        # Shuffled first, so that texts do not travel both as they are and escaped.
        turns.repartition("conv_id", "part")
        .withColumns({"header": header, "body": body})
        .withColumns(
            {
                "end": F.sum(length).over(
                    order.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "is_last": lead("role").over(order).isNull() & (col("later") == 0),
            }
        )
    )

    loss_end = col("end") - len(template.closing)
    loss_start = loss_end - when(col("is_reply"), F.length("body")).otherwise(0)
    target = struct("end", loss_start.alias("loss_start"), loss_end.alias("loss_end"))
    has_example = col("is_reply") | (col("is_last") & lit(keep_unanswered))
    piece = struct("end", concat("header", "body", lit(template.closing)).alias("text"))
    return placed.groupBy("conv_id", "part", "earlier", "later").agg(
        array_join(sort_array(collect_list(piece)).getField("text"), "").alias("text"),
        sort_array(collect_list(when(has_example, target))).alias("targets"),
        F.max("end").alias("length"),
    )


def _expand_part_runs(parts: DataFrame, length: int) -> DataFrame:
    """The ``uses`` of each part in runs from number ``first`` on, with the text that they need.

    The examples that end in a part use it up to their target, and all later ones use it whole.
    """
    whole = struct(
        *(col("length").alias(name) for name in ("end", "loss_start", "loss_end"))
    )
    own = F.slice("targets", least("first", size("targets")).cast("int") + 1, length)
    padding = least(lit(length), col("uses") - col("first")).cast("int") - size(own)
    return (
        parts.withColumn("uses", size("targets") + col("later"))
        .filter(col("uses") > 0)
        .withColumn("first", explode(sequence(lit(0), col("uses") - 1, lit(length))))
        .withColumn("targets", concat(own, array_repeat(whole, padding)))
        .withColumn("text", left("text", element_at("targets", -1).end.cast("int")))
    )
