"""Block-level mixing of corpus sources to match target weights.

Each source's words are concatenated and split into fixed-length blocks. Every output shard samples
how many of its slots go to each source. A source's slots, numbered across all shards, are mapped to
its blocks by a per-epoch pseudorandom permutation, so no block repeats before all have been used.
Blocks are then joined to slots on the block index.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hectoscope.llm.arrays import expand_ranges
from hectoscope.llm.permutations import permuted_index
from hectoscope.llm.rows import (
    ROW_KEY,
    with_cumulative_offset,
    with_row_key,
    evaluate_once,
)
from hectoscope.operators.joins import lookup_join, null_safe_join
from hectoscope.operators.ranking import running_totals
from hectoscope.sources.scratch import materialize

_SPACE = r"[\x20\x09-\x0D]*+"
_WORD = r"[^\x20\x09-\x0D]++"
_SHARDS_PER_TASK = 32
_SLOT_NUMERIC_COLUMNS = ("shard", "slot", "epoch", "block", "length")


@dataclass(frozen=True)
class Mix:
    """A mixing plan, with methods to get the output by block, by document or as usage statistics.

    ``targets`` has ``(source, source_size, target)``. ``slots`` has ``(shard, slot, source, epoch,
    block, length)``; only a source's last block, and the last slot that it fills, can be partial.
    """

    documents: DataFrame
    placed: DataFrame
    targets: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return the document spans that fill the slots: ``n_words`` starting at ``first_word``."""
        block_words = self.block_words
        block_ids = F.expr(
            f"sequence(before DIV {block_words}, (before + size - 1) DIV {block_words})"
        )
        doc_blocks = self.placed.filter("size > 0").withColumn(
            "block", F.explode(block_ids)
        )
        start = f"greatest(before, block * {block_words})"
        # Force a sort-merge join: slots grow with the corpus, but compress so well that Spark would
        # otherwise broadcast them.
        slots = self.slots.hint("merge")
        spans = null_safe_join(
            doc_blocks, slots, ["source", "block"], "inner"
        ).selectExpr(
            *ROW_KEY,
            "size",
            "epoch",
            "shard",
            "slot",
            f"{start} - block * {block_words} AS offset",
            f"int({start} - before) AS first_word",
            f"int(least(before + size, block * {block_words} + length) - {start}) AS n_words",
        )
        return spans.filter("n_words > 0")

    def usage(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source)`` for each document.

        ``taken`` is the number of words sampled from the document across all epochs.
        """
        sampled_words = (
            self.spans().groupBy(*ROW_KEY).agg(F.sum("n_words").alias("taken"))
        )
        doc_usage = null_safe_join(self.placed, sampled_words, ROW_KEY, "left")
        return lookup_join(doc_usage, self.targets, ["source"]).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return ``(shard, slot, source, parts)``, with ordered parts of ``doc_id`` and ``text``."""
        span = F.struct("shard", "slot", "offset", "first_word", "n_words")
        spans = self.spans().groupBy(*ROW_KEY).agg(F.collect_list(span).alias("spans"))
        parts = null_safe_join(self.documents, spans, ROW_KEY, "inner").select(
            "doc_id", "document.source", F.inline(_with_span_text(F.col("spans")))
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        return parts.groupBy("shard", "slot", "source").agg(sorted_parts.alias("parts"))

    def excerpts(self) -> DataFrame:
        """Return ``(doc_id, epoch, text, document)`` for each document sampled in each epoch.

        ``text`` is the full text, unless the last epoch sampled only some of the document's blocks.
        """
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("first_word", "n_words"))
        ).alias("spans")
        is_complete = F.expr("sum(n_words) = max(size) AS whole")
        spans = self.spans().groupBy(*ROW_KEY, "epoch").agg(sorted_spans, is_complete)
        partial_text = F.array_join(_with_span_text(F.col("spans"))["text"], "")
        text = F.when(F.col("whole"), F.col("document.text")).otherwise(partial_text)
        joined = null_safe_join(self.documents, spans, ROW_KEY, "inner")
        return joined.select("doc_id", "epoch", text.alias("text"), "document")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs``, given ``(source, weight)`` rows.

    Words are delimited by ASCII whitespace. Each source's target is capped at ``max_epochs`` times
    its size, and the excess is redistributed to the other sources by weight. Each source meets its
    target to the nearest word, and no word is sampled more than ``max_epochs`` times. The plan is
    deterministic given the rows and arguments.

    Null is treated as a regular source. Sources without a positive weight are not sampled, and
    duplicate weight rows are summed. A text that is null or has no words has size 0 and is never
    sampled. Duplicate rows in ``docs`` are treated as separate documents.
    """
    documents = with_row_key(docs)
    word_count = F.zeroifnull(F.regexp_count("document.text", F.lit(_WORD))).cast(
        "long"
    )
    doc_sizes = materialize(
        documents.select(*ROW_KEY, "document.source", word_count.alias("size"))
    )
    doc_offsets = materialize(
        with_cumulative_offset(doc_sizes, ["source"], ROW_KEY, F.col("size"), seed)
    )
    targets = materialize(_targets(doc_sizes, weights, share, max_epochs))
    slots = materialize(_slots(targets, block_words, shard_blocks, seed))
    return Mix(documents, doc_offsets, targets, slots, block_words)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin to sources in code point order, null last."""
    sources = materialize(docs.select("source").distinct())
    sources = sources.selectExpr(
        "source", "0 AS all", "isnull(source) AS last", "1L AS n"
    )
    ranked = running_totals(sources, ["all"], ["last", "source"])
    weight = F.lit(list(map(float, weights)))[
        (F.col("n_before") % len(weights)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute word targets by water-filling: proportional to weight, up to each source's cap."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    weights = valid_weights.groupBy("source").agg(
        F.expr("double(sum(weight)) AS weight")
    )
    sources = materialize(null_safe_join(source_sizes, weights, ["source"], "left"))
    budget = share * sources.selectExpr("nvl(sum(source_size), 0)").first()[0]

    # Sources reach their caps in this order. Each row computes the water level assuming only the
    # preceding sources are capped. A wrong assumption underestimates the level, so take the maximum.
    weighted = sources.filter("weight > 0").selectExpr(
        "*", "0 AS all", "source_size / weight AS at"
    )
    cumulative = running_totals(
        weighted, ["all"], ["at", "source"], ["source_size", "weight"]
    )
    remaining_budget = budget - max_epochs * F.col("source_size_before")
    level = cumulative.agg(
        F.max(
            remaining_budget / F.expr("greatest(weight_total - weight_before, weight)")
        )
    )
    uncapped_target = F.zeroifnull("weight") * (level.first()[0] or 0.0)
    target = F.least(
        uncapped_target, (F.col("source_size") * max_epochs).cast("double")
    )
    return sources.select("source", "source_size", target.alias("target"))


def _slots(
    targets: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign source blocks to shard slots.

    Each task handles a run of consecutive shards and an even share of each source's draws.
    """
    last_epoch_draws = f"ceil(words % source_size / {block_words})"
    draws = f"words DIV source_size * ceil(source_size / {block_words}) + {last_epoch_draws} AS draws"
    sources = targets.selectExpr(
        "source", "source_size", "bigint(round(target)) AS words"
    )
    sources = sources.filter("words > 0").selectExpr(
        "*", draws, f"xxhash64({seed}, source) AS key"
    )
    n_shards = math.ceil(
        sources.selectExpr("nvl(sum(draws), 1)").first()[0] / shard_blocks
    )
    n_runs = math.ceil(n_shards / _SHARDS_PER_TASK)
    shards_per_run = math.ceil(n_shards / n_runs)

    quotas = sources.selectExpr("*", f"least(draws, {n_runs}) AS parts")
    quotas = quotas.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    ).selectExpr(
        *sources.columns,
        f"(part * {n_runs} + pmod(key, {n_runs})) DIV parts AS run",
        "part * draws DIV parts AS first",
        "(part + 1) * draws DIV parts AS end",
    )

    def assign_slots(quotas: pa.Table) -> pa.Table:
        quotas, run = quotas.sort_by("source"), quotas["run"][0].as_py()
        rng = np.random.default_rng([seed % 2**64, run])
        start = quotas["first"].to_numpy()
        end = quotas["end"].to_numpy()
        shard, slot, source_index, draw = _assign_draws_to_shards(
            start, end, shards_per_run, rng
        )
        size, target_words, key = (
            quotas[c].to_numpy()[source_index] for c in ("source_size", "words", "key")
        )

        epoch, draw_in_epoch = np.divmod(draw, -(-size // block_words))
        # A source's partial block comes last in each epoch, so each draw's word offset is known.
        block = draw_in_epoch.copy()
        n_full = size // block_words
        is_full = draw_in_epoch < n_full
        block[is_full] = permuted_index(
            draw_in_epoch[is_full], n_full[is_full], (key + epoch)[is_full]
        )
        remaining_words = (
            np.minimum(size, target_words - epoch * size) - draw_in_epoch * block_words
        )
        columns = [
            run * shards_per_run + shard,
            slot,
            epoch,
            block,
            np.minimum(remaining_words, block_words),
        ]
        return pa.table(
            [quotas["source"].take(source_index), *columns],
            names=["source", *_SLOT_NUMERIC_COLUMNS],
        )

    schema = targets.selectExpr(
        "source", *(f"bigint(NULL) AS {name}" for name in _SLOT_NUMERIC_COLUMNS)
    ).schema
    # Quotas are tiny compared to the slots they produce, so partitions must not be coalesced by size.
    return (
        quotas.repartition(n_runs, "run")
        .groupBy("run")
        .applyInArrow(assign_slots, schema)
    )


def _assign_draws_to_shards(
    start: np.ndarray, end: np.ndarray, n_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Distribute each source's draws ``range(start, end)``; return shard, slot, source, draw rows.

    A shard's counts are multinomial, with probabilities proportional to each source's remaining
    quota. Counts above a quota are resampled, so every quota is met after the last shard.
    """
    total, shards = int((end - start).sum()), []
    for shard in range(n_shards):
        n_slots = total * (shard + 1) // n_shards - total * shard // n_shards
        counts = np.zeros_like(start)
        while n_unfilled := n_slots - counts.sum():
            remaining = end - start - counts
            counts += np.minimum(
                rng.multinomial(n_unfilled, remaining / remaining.sum()), remaining
            )
        slots = rng.permutation(n_slots)
        shards.append([np.full(n_slots, shard), slots, *expand_ranges(start, counts)])
        start = start + counts
    return np.hstack(shards)


def _with_span_text(spans: Column) -> Column:
    """Add a ``text`` field to each span of a ``document``, preserving trailing whitespace."""

    def add_text(words: Column, span: Column) -> Column:
        span_words = F.slice(words, span["first_word"] + 1, span["n_words"])
        return span.withField("text", F.array_join(span_words, ""))

    words = F.regexp_extract_all("document.text", F.lit(_SPACE + _WORD + _SPACE), 0)
    return evaluate_once(
        words,
        lambda doc_words: F.transform(spans, lambda span: add_text(doc_words, span)),
    )
