"""LLM data operators with production parameters, each run on a full table in a corpus directory."""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.llm.embedding_dedup import find_near_duplicate_vectors
from hectoscope.llm.line_dedup import LineIndex
from hectoscope.llm.lm_scoring import score_corpus
from hectoscope.llm.mixing import Mix, assign_cyclic_weights, mix_sources
from hectoscope.llm.packing import pack_pieces, tokenize_into_pieces
from hectoscope.llm.quality import cotrain
from hectoscope.llm.sharding import shuffle_into_shards
from hectoscope.llm.simhash import find_near_duplicate_groups

MIN_COSINE_SIMILARITY = 0.93
N_SHARDS = 24
LEAST_LINE_CHARS, LEAST_LINE_DOCUMENTS = 40, 5
SHINGLE_WORDS, MOST_DIFFERING_BITS = 3, 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_EPOCHS = 2
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

ARROW_BATCH_BYTES = 4 * 2**20
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Equivalent reference queries in DuckDB SQL, written for readability rather than scale.
_SQL_DIR = resources.files(__package__) / "sql"
EMBEDDING_GROUPS_SQL = (_SQL_DIR / "embedding_groups.sql").read_text(encoding="utf-8")
DEDUPLICATED_LINES_SQL = (_SQL_DIR / "deduplicated_lines.sql").read_text(
    encoding="utf-8"
)


def read_corpus_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory.

    Rows are wide, and each batch is buffered several times during transfer to Python, so Arrow
    batches are capped at :data:`ARROW_BATCH_BYTES` unless the session already sets a limit.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, ARROW_BATCH_BYTES)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read document labels as the boolean columns ``quality`` and ``harmless`` (non-toxic)."""
    labels = read_corpus_table(spark, folder, "labels")
    return labels.selectExpr(
        "doc_id", "quality = 1 AS quality", "toxic = 0 AS harmless"
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a source-weighted mix of 1.5x the word count of ``docs``, capped at two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MOST_EPOCHS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count and duplicate group within its label."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, folder, "embeddings"), MIN_COSINE_SIMILARITY
    )


def shuffled_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Shuffle the documents into shards balanced by row count and return the shard assignments."""
    shards = shuffle_into_shards(read_corpus_table(spark, folder), N_SHARDS, output)
    return shards.selectExpr(
        "document.doc_id",
        "nvl(octet_length(document.text), 0) + 8L AS size",
        "crc32(nvl(document.text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a hash of its cleaned text."""
    docs = read_corpus_table(spark, folder)
    cleaned = LineIndex.build(docs, LEAST_LINE_CHARS, LEAST_LINE_DOCUMENTS).deduplicate(
        docs
    )
    return cleaned.selectExpr(
        "doc_id",
        "bigint(n_lines) AS n_lines",
        "bigint(size(removed)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = build_training_pieces(read_corpus_table(spark, folder), tokenizer_dir)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, SEQUENCE_TOKENS).drop("twin")


def pseudo_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    return score_corpus(read_corpus_table(spark, folder))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return build_training_mix(read_corpus_table(spark, folder)).usage()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and harmlessness probabilities, and whether it is kept."""
    docs = read_corpus_table(spark, folder)
    return (
        cotrain(docs, read_quality_labels(spark, folder)).score(docs).drop("document")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, folder), SHINGLE_WORDS, MOST_DIFFERING_BITS
    )
