"""Text column statistics, computed from value counts so each distinct string is processed once."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hectoscope.operators.frequencies import COLUMN_KEY
from hectoscope.operators.ranking import top_k
from hectoscope.operators.summary import summarize
from hectoscope.sources.scratch import materialize

# Regex for each token kind. Punctuation and non-breaking spaces are treated as part of a word.
TOKEN_PATTERNS = {"word": r"[^ \t\r\n]+", "character": r"(?s)."}


def text_lengths(counts: DataFrame) -> DataFrame:
    """Compute non-null and empty counts and length statistics (in code points) per text column."""
    lengths = (
        counts.filter("family = 'text'")
        .groupBy(*COLUMN_KEY, F.expr("double(length(value_text)) AS value"))
        .agg(F.sum("n").alias("n"))
    )
    return summarize(materialize(lengths), COLUMN_KEY, {"median": 0.5}).selectExpr(
        *COLUMN_KEY,
        "count AS n",
        "n_zeros AS n_empty",
        "int(min) AS min_length",
        "int(max) AS max_length",
        "mean AS mean_length",
        "median AS median_length",
    )


def top_tokens(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words and characters per text column by frequency, then code point."""
    patterns = F.create_map(
        *(F.lit(part) for item in TOKEN_PATTERNS.items() for part in item)
    )
    tokens = (
        counts.filter("family = 'text'")
        .select(
            *COLUMN_KEY, "value_text", "n", F.explode(patterns).alias("kind", "pattern")
        )
        .selectExpr("*", "explode(regexp_extract_all(value_text, pattern, 0)) AS token")
        .groupBy(*COLUMN_KEY, "kind", "token")
        .agg(F.sum("n").alias("n"))
    )
    ranked = top_k(tokens, [*COLUMN_KEY, "kind"], [F.desc("n"), "token"], k)
    return ranked.select(*COLUMN_KEY, "kind", "rank", "token", "n")


def variant_spellings(counts: DataFrame) -> DataFrame:
    """Find spelling variants that differ only in case, surrounding whitespace or Unicode form.

    Returns each variant ``spelling`` and its row count ``n``, along with the canonical (most
    frequent) spelling ``usual`` and its row count ``n_usual``.
    """

    def normalize_text(texts: pa.Array) -> pa.Array:
        nfc_texts = (unicodedata.normalize("NFC", text) for text in texts.to_pylist())
        return pc.utf8_lower(pa.array(nfc_texts, pa.string()))

    # Normalize in a UDF: Spark's only alternative, collations, would also ignore control characters.
    space = r"\p{IsWhite_Space}"
    trimmed = F.regexp_replace(
        "value_text", rf"\A{space}++|(?<!{space}){space}++\z", ""
    )
    spellings = materialize(
        counts.filter("family = 'text' AND value_text IS NOT NULL").select(
            *COLUMN_KEY,
            F.arrow_udf(normalize_text, "string")(trimmed).alias("meaning"),
            F.col("value_text").alias("spelling"),
            "n",
        )
    )
    keys = [*COLUMN_KEY, "meaning"]
    canonical = spellings.groupBy(*keys).agg(
        F.expr("min(struct(-n, spelling)).spelling AS usual"),
        F.max("n").alias("n_usual"),
    )
    return spellings.join(canonical, keys).filter("spelling <> usual").drop("meaning")
