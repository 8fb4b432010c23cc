"""Chat formatting with prefix-target expansion, using only built-in DataFrame functions."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    r"""Formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Within a role or text, these markers and the ``reserved`` strings are escaped with a backslash
    after their first character: ``</s>`` becomes ``<\/s>``, and ``<\/s>`` becomes ``<\\/s>``. This
    prevents marker injection, is reversible and leaves all other text unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>", "<|endoftext|>")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} cannot be escaped: a control string needs two characters, "
                    "no backslash, and none inside it with which a control string begins"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that must be escaped in text."""
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``."""
        return F.regexp_replace(text, self._opener(backslashes="*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return F.regexp_replace(text, self._opener(backslashes="+") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped ``(role, text)`` turns."""

        def parse_turn(raw_turn: Column) -> Column:
            body = F.substr(raw_turn, F.lit(len(self.turn_start) + 1))
            role, text = (
                F.substring_index(body, self.role_end, side) for side in (1, -1)
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(turns, parse_turn)

    def _opener(self, backslashes: str) -> str:
        """Build a regex matching the first character of a possibly escaped control string.

        ``backslashes`` is the quantifier for the backslashes that follow that character.
        """
        first_chars = re.escape(
            "".join(sorted({control[0] for control in self.controls}))
        )
        alternatives = (
            rf"{re.escape(control[0])}(?=\\{backslashes}+{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"(?=[{first_chars}])({'|'.join(alternatives)})"


def prefix_target_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
    chars_per_task: int = 2**27,
) -> DataFrame:
    """Build one example per ``target_role`` turn, with earlier turns as non-trainable context.

    Takes ``(conv_id, turn, role, text)`` and ignores other columns. Returns ``conv_id``,
    ``n_turns`` (the example's turn count), the formatted ``text``, the loss mask ``[loss_start,
    loss_end)`` as zero-based code point offsets of the reply's escaped text, and ``is_last``, which
    flags a conversation's longest example. With ``keep_unanswered``, a conversation that does not
    end in a reply also yields an example with all its turns and an empty mask, so no turn is lost.

    Turns are ordered by ``turn`` (nulls last), then role and text. A null role or text is treated
    as empty. Duplicate rows are kept. Rows with a null ``conv_id`` form a single conversation.

    Each conversation is collected into one row, which is no larger than its last example. The total
    size of its examples is quadratic in its length, so they are split across multiple tasks once
    they exceed ``chars_per_task``.
    """
    role, text = (
        F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    estimated_chars = (
        F.sum(F.length(F.concat_ws(template.role_end, role, text))) * F.count("*") / 4
    )
    n_splits = F.least(F.count("*"), F.ceil(estimated_chars / chars_per_task))
    conversations = turns.groupBy("conv_id").agg(
        sorted_turns.alias("turns"), n_splits.alias("ways")
    )

    n_partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = conversations.withColumn("way", F.explode(F.expr("sequence(0, ways - 1)")))
    repartitioned = splits.filter("ways > 1").repartition(
        n_partitions, "conv_id", "way"
    )
    splits = splits.filter("ways = 1").unionByName(repartitioned)

    def format_turn(turn: Column) -> Column:
        head = [
            F.lit(template.turn_start),
            template.escape(turn["role"]),
            F.lit(template.role_end),
        ]
        return F.concat(*head, template.escape(turn["text"]), F.lit(template.turn_end))

    def is_reply(n_turns: Column) -> Column:
        return F.element_at("turns", n_turns)["role"] == target_role

    last = F.size("turns")
    prefix_ends = F.filter(
        F.sequence(F.lit(1), last),
        lambda n: is_reply(n) | (n == last) & F.lit(keep_unanswered),
    )
    assigned_ends = F.filter("ends", lambda _, i: i % F.col("ways") == F.col("way"))
    # Using explode_outer on a plain column avoids copying or recomputing the conversation per row.
    prefixes = (
        splits.withColumns(
            {"formatted": F.transform("turns", format_turn), "ends": prefix_ends}
        )
        .withColumn("own_ends", assigned_ends)
        .withColumn("n_turns", F.explode_outer("own_ends"))
        .filter("n_turns IS NOT NULL")
        .withColumn("text", F.array_join(F.slice("formatted", 1, F.col("n_turns")), ""))
    )
    reply = F.substring_index(
        F.element_at("formatted", F.col("n_turns")), template.role_end, -1
    )
    loss_end = F.length("text") - len(template.turn_end)
    loss_start = F.when(is_reply(F.col("n_turns")), F.length("text") - F.length(reply))
    return prefixes.select(
        "conv_id",
        "n_turns",
        "text",
        loss_start.otherwise(loss_end).alias("loss_start"),
        loss_end.alias("loss_end"),
        F.expr("n_turns = element_at(ends, -1) AS is_last"),
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(
        F.expr("substr(text, loss_start + 1, loss_end - loss_start)")
    )
