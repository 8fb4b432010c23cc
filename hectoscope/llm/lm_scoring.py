"""Score documents by masked pseudo-likelihood using a network trained on a corpus.

Every word is masked in turn and predicted from its left and right context. The sum of those
log-probabilities is high for fluent text and low for text that is unlike the corpus.

The network gives each frequent word its own token and maps all others to a single rare token. A
word's probability given that token comes from a table of exact counts, which grows with the corpus
and is looked up with a join.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.llm.arrays import bounded_slices, list_array, iter_utf8_bytes
from hectoscope.llm.rows import ROW_KEY, with_row_key
from hectoscope.llm.window_network import (
    BOUNDARY_TOKEN_ID,
    NetworkShape,
    WindowNetwork,
    initialize_parameters,
)
from hectoscope.operators.joins import lookup_join
from hectoscope.sources.commits import current_folder, new_result
from hectoscope.sources.scratch import materialize

# Token shared by all out-of-vocabulary words. Vocabulary words start at the next id.
RARE_TOKEN_ID = BOUNDARY_TOKEN_ID + 1

_TOKEN_ID_DTYPE = np.dtype("<u2")
_SENTENCE_PUNCTUATION = b".,;:"
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SENTENCE_PUNCTUATION,
    string.ascii_lowercase.encode() + b" " * len(_SENTENCE_PUNCTUATION),
)
_WORD_COUNT_BATCH_SIZE = 500_000
_TOKEN_BATCH_SIZE = 2**19
_PARAMETERS_PER_SLICE = 4096
_REPLICAS_PER_SUM = 256
_FEWEST_REPLICA_WORDS = 2**16
_MOST_REPLICA_WORDS = 2**23
# Matches the seed of Spark's xxhash64, so Python workers and SQL hash a word to the same key.
_KEY_SEED = 42
# Sums across tasks use fixed-point arithmetic in these units, so they are order-independent.
_LOG_UNIT, _CHANGE_UNIT = 2**-24, 2**-44


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: vocabulary, unigram probabilities and window network parameters.

    ``rare_counts`` has ``(key, n)`` for every out-of-vocabulary word that occurs more than once.
    Of the corpus's ``n_words`` word occurrences, ``n_rare`` are out of vocabulary.
    """

    vocabulary: Mapping[bytes, int]
    rare_counts: DataFrame
    n_words: int
    n_rare: int
    shares: np.ndarray
    shape: NetworkShape
    parameters: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``pseudo_perplexity`` per row.

        Text is split on ASCII whitespace and ``.,;:``, with A-Z lowercased. Unseen words get a
        count of one. A null text or one without words has log-likelihood 0 and null perplexity.
        Identical texts get the same score regardless of id; other columns are ignored.
        """
        return self._scored(self._encoded(docs))

    def save(self, output: str) -> None:
        """Atomically commit this model as the current version in the ``output`` folder."""
        spark = self.rare_counts.sparkSession
        words = sorted(self.vocabulary, key=self.vocabulary.get)
        network = {
            "words": pa.array([words], pa.list_(pa.binary())),
            "n_words": [self.n_words],
            "n_rare": [self.n_rare],
            "shares": [self.shares],
            "shape": [astuple(self.shape)],
            "parameters": [self.parameters],
        }
        with new_result(spark, output, "masked model") as folder:
            spark.createDataFrame(pa.table(network)).write.parquet(f"{folder}/network")
            self.rare_counts.write.parquet(f"{folder}/rare_counts")

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> MaskedModel:
        """Load the model most recently saved to ``output``."""
        folder = current_folder(spark, output)
        saved = spark.read.parquet(f"{folder}/network").first()
        return cls(
            {
                word: token
                for token, word in enumerate(map(bytes, saved.words), RARE_TOKEN_ID + 1)
            },
            spark.read.parquet(f"{folder}/rare_counts"),
            saved.n_words,
            saved.n_rare,
            np.array(saved.shares),
            NetworkShape(*saved.shape),
            np.array(saved.parameters, np.float32),
        )

    def _encoded(self, docs: DataFrame) -> DataFrame:
        """Materialize each row's token ``ids`` and the hash keys of its ``rare`` words."""
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(self.vocabulary)

        def encode(texts: pa.Array) -> pa.Array:
            get_token_id = vocabulary_bc.value.get
            ids = []
            sizes = []
            keys = bytearray()
            for words in map(_words, iter_utf8_bytes(texts)):
                token_ids = np.fromiter(
                    map(get_token_id, words, repeat(RARE_TOKEN_ID)),
                    _TOKEN_ID_DTYPE,
                    len(words),
                )
                rare_words = [
                    words[i]
                    for i in np.flatnonzero(token_ids == RARE_TOKEN_ID).tolist()
                ]
                keys += b"".join(
                    map(xxhash.xxh64_digest, rare_words, repeat(_KEY_SEED))
                )
                ids.append(token_ids.tobytes())
                sizes.append(len(rare_words))
            rare_keys = list_array(sizes, np.frombuffer(keys, ">i8").astype(np.int64))
            return pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), rare_keys], ["ids", "rare"]
            )

        tokens = F.arrow_udf(encode, "struct<ids binary, rare array<long>>")(
            "document.text"
        )
        rows = with_row_key(docs.select("doc_id", "text")).withColumn("tokens", tokens)
        return materialize(rows.select(*ROW_KEY, "tokens.*"))

    def _scored(self, encoded: DataFrame) -> DataFrame:
        shape = self.shape
        parameters_bc = encoded.sparkSession.sparkContext.broadcast(self.parameters)
        singleton_log_prob = -math.log(max(self.n_rare, 1))

        def sum_log_probs(ids: pa.Array) -> pa.Array:
            network = WindowNetwork(shape, parameters_bc.value)
            sums = [np.empty(0)]
            for stream, positions, sizes in _iter_token_streams(ids, shape.reach):
                log_probs = network.log_probabilities(stream, positions)
                log_probs = log_probs + singleton_log_prob * (
                    stream[positions] == RARE_TOKEN_ID
                )
                sums.append(
                    np.bincount(
                        np.arange(len(sizes)).repeat(sizes), log_probs, len(sizes)
                    )
                )
            return pa.array(np.concatenate(sums))

        base_scores = encoded.select(
            *ROW_KEY,
            F.expr(f"length(ids) DIV {_TOKEN_ID_DTYPE.itemsize} AS n_words"),
            F.arrow_udf(sum_log_probs, "double")("ids").alias("predicted"),
        )
        # Base scores assume each rare word was seen once. A word seen n times is n times as likely.
        rare_keys = encoded.select(*ROW_KEY, F.explode("rare").alias("key"))
        corrections = lookup_join(rare_keys, self.rare_counts, ["key"], "inner").select(
            *ROW_KEY, (F.log("n") / _LOG_UNIT).cast("long").alias("gain")
        )
        grouped = base_scores.unionByName(
            corrections, allowMissingColumns=True
        ).groupBy(*ROW_KEY)
        log_likelihood = F.max("predicted") + F.zeroifnull(F.sum("gain")) * _LOG_UNIT
        scores = grouped.agg(
            F.max("n_words").alias("n_words"), log_likelihood.alias("log_likelihood")
        )
        perplexity = F.expr("exp(-try_divide(log_likelihood, n_words))")
        return scores.drop("twin").withColumn("pseudo_perplexity", perplexity)


def train_masked_model(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    merges: int = 3,
    seed: int = 0,
) -> MaskedModel:
    """Count the words in ``docs``, then train on all of them for ``epochs`` epochs.

    Each epoch splits the documents into ``merges`` parts. Each part is partitioned by a seeded hash
    across network replicas, which are trained independently and averaged, weighted by word count.
    The weights depend on the rows and ``seed``, not on input partitioning or task retries.
    """
    return _encode_and_train(docs, shape, epochs, merges, seed)[0]


def score_corpus(
    docs: DataFrame,
    shape: NetworkShape = NetworkShape(),
    epochs: int = 1,
    merges: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Run :func:`train_masked_model` and :meth:`MaskedModel.score`, encoding ``docs`` only once."""
    model, encoded = _encode_and_train(docs, shape, epochs, merges, seed)
    return model._scored(encoded)


def _encode_and_train(
    docs: DataFrame, shape: NetworkShape, epochs: int, merges: int, seed: int
) -> tuple[MaskedModel, DataFrame]:
    if not RARE_TOKEN_ID < shape.n_tokens <= 2 ** (8 * _TOKEN_ID_DTYPE.itemsize):
        raise ValueError(f"a vocabulary of {shape.n_tokens} tokens is not supported")
    model = _initialize_model(docs, shape, seed)
    encoded = model._encoded(docs)
    for step in range(epochs * merges):
        hashed = encoded.select(
            F.xxhash64(F.lit(seed + step // merges), *ROW_KEY), "ids"
        )
        part = hashed.toDF("draw", "ids").filter(
            f"pmod(hash(draw), {merges}) = {step % merges}"
        )
        model = replace(
            model,
            parameters=_train_and_average_replicas(
                part, model, model.n_words // merges + 1
            ),
        )
    return model, encoded


def _initialize_model(docs: DataFrame, shape: NetworkShape, seed: int) -> MaskedModel:
    """Build an untrained model from the exact word counts of ``docs``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            columns = [
                pa.array(list(counts), pa.binary()),
                pa.array(counts.values(), pa.int64()),
            ]
            counts.clear()
            return pa.record_batch(columns, names=["word", "n"])

        for batch in batches:
            for text in iter_utf8_bytes(batch.column(0)):
                counts.update(_words(text))
                if len(counts) > _WORD_COUNT_BATCH_SIZE:
                    yield flush()
        yield flush()

    counts = docs.select("text").mapInArrow(count_words, "word binary, n long")
    total = F.sum("n").alias("n")
    counts = materialize(counts.groupBy("word").agg(total))
    n_words = counts.selectExpr("nvl(sum(n), 0)").first()[0]
    # Map overlong words to the rare token to bound the vocabulary's size in bytes as well as words.
    frequent = counts.filter("length(word) <= 64").orderBy(F.desc("n"), "word")
    frequent = frequent.limit(shape.n_tokens - RARE_TOKEN_ID - 1).toArrow()

    token_counts = np.zeros(shape.n_tokens)
    token_counts[RARE_TOKEN_ID + 1 :][: len(frequent)] = frequent["n"].to_numpy()
    n_rare = n_words - int(token_counts.sum())
    token_counts[RARE_TOKEN_ID] = n_rare + 1
    unigram_probs = (token_counts + 1 / shape.n_tokens) / (token_counts.sum() + 1)
    vocabulary = {
        word: i
        for i, word in enumerate(frequent["word"].to_pylist(), RARE_TOKEN_ID + 1)
    }
    parameters = initialize_parameters(shape, unigram_probs, seed)

    vocabulary_df = F.broadcast(
        docs.sparkSession.createDataFrame(frequent.select(["word"]))
    )
    rare_words = counts.filter("n > 1").join(vocabulary_df, "word", "left_anti")
    rare_counts = materialize(
        rare_words.groupBy(F.xxhash64("word").alias("key")).agg(total)
    )
    return MaskedModel(
        vocabulary, rare_counts, n_words, n_rare, unigram_probs, shape, parameters
    )


def _train_and_average_replicas(
    part: DataFrame, model: MaskedModel, approx_words: int
) -> np.ndarray:
    """Train replicas on ``part`` and return their mean parameters, weighted by word count.

    Updates are summed by tree aggregation, with the final stage partitioned by parameter slice.
    """
    shape = model.shape
    initial_state_bc = part.sparkSession.sparkContext.broadcast(
        (model.parameters, model.shares)
    )
    schema = "slice int, words long, weighted binary"
    # Scale both the replica count and the words per replica with the input, up to a per-task limit.
    target_replicas = math.sqrt(approx_words / _FEWEST_REPLICA_WORDS)
    n_replicas = math.ceil(max(target_replicas, approx_words / _MOST_REPLICA_WORDS))

    def serialize_slices(sums: Mapping[int, tuple[int, np.ndarray]]) -> pa.Table:
        word_counts, deltas = zip(*sums.values())
        slice_ids = pa.array(list(sums), pa.int32())
        delta_bytes = [delta.tobytes() for delta in deltas]
        return pa.table(
            {"slice": slice_ids, "words": word_counts, "weighted": delta_bytes}
        )

    def train_replica(rows: pa.Table) -> pa.Table:
        parameters, unigram_probs = initial_state_bc.value
        network, n_words = WindowNetwork(shape, parameters), 0
        for stream, positions, _ in _iter_token_streams(
            rows.sort_by("draw")["ids"], shape.reach
        ):
            network.learn(stream, positions, unigram_probs)
            n_words += len(positions)
        delta = np.rint(
            (network.parameters - parameters) * (n_words / approx_words / _CHANGE_UNIT)
        )
        split_points = range(
            _PARAMETERS_PER_SLICE, len(parameters), _PARAMETERS_PER_SLICE
        )
        delta_slices = np.split(delta.astype(np.int64), split_points)
        return serialize_slices(
            {
                slice_id: (n_words, values)
                for slice_id, values in enumerate(delta_slices)
            }
        )

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for slice_id, n_words, delta_bytes in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                total_words, total_delta = sums.get(slice_id, (0, 0))
                sums[slice_id] = total_words + n_words, total_delta + np.frombuffer(
                    delta_bytes, np.int64
                )
        if sums:
            yield from serialize_slices(sums).to_batches()

    replica = F.pmod("draw", F.lit(n_replicas))
    partitioned = part.withColumn("replica", replica).repartition(n_replicas, "replica")
    updates = (
        partitioned.groupBy("replica")
        .applyInArrow(train_replica, schema)
        .filter("words > 0")
    )
    n_partitions = n_replicas
    while n_partitions > _REPLICAS_PER_SUM:
        n_partitions = math.ceil(n_partitions / _REPLICAS_PER_SUM)
        updates = updates.repartition(n_partitions, F.spark_partition_id()).mapInArrow(
            sum_updates, schema
        )
    sums = sorted(
        updates.repartition("slice").mapInArrow(sum_updates, schema).collect()
    )
    initial_state_bc.unpersist()
    if not sums:
        return model.parameters
    total_delta = np.frombuffer(b"".join(row.weighted for row in sums), np.int64)
    mean_delta = total_delta * (_CHANGE_UNIT * approx_words / sums[0].words)
    return model.parameters + mean_delta.astype(np.float32)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _iter_token_streams(
    ids: pa.Array, reach: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield boundary-padded token ids, word positions and lengths for each batch of documents."""
    padding = np.full(reach, BOUNDARY_TOKEN_ID, _TOKEN_ID_DTYPE).tobytes()
    sizes = pc.binary_length(ids).to_numpy() // _TOKEN_ID_DTYPE.itemsize
    for batch_slice in bounded_slices(sizes, _TOKEN_BATCH_SIZE):
        stream = np.frombuffer(
            padding.join([b"", *ids[batch_slice].to_pylist(), b""]), _TOKEN_ID_DTYPE
        )
        yield stream, np.flatnonzero(stream != BOUNDARY_TOKEN_ID), sizes[batch_slice]
