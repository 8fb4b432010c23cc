"""A quality classifier learned by co-training (Blum and Mitchell, 1998).

One classifier uses a document's text and another its page metadata. In each round both score every
unlabelled document, and a sample of each one's high-confidence predictions becomes pseudo-labels
for the other. Both are calibrated by cross-validation, so all labels remain available for training.
The final score combines the two.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.functions.columns import column
from hectoscope.llm.arrays import list_array
from hectoscope.llm.logistic import SparseModel, calibrate, sigmoid
from hectoscope.llm.rows import row_as_struct
from hectoscope.llm.views import VIEWS, extract_view_features
from hectoscope.sources.commits import current_folder, publish
from hectoscope.sources.scratch import materialize, scratch_scope

_NUM_FOLDS = 5
# Calibration fits only a few parameters, so skip the remaining folds after this many examples.
_CALIBRATION_SAMPLE_SIZE = 1500

_MODEL_SCHEMA = """
    judges array<struct<
        criterion string,
        models array<struct<features array<int>, weights array<double>, bias double>>,
        slopes array<double>,
        shift double
    >>,
    metadata array<string>,
    n_pseudo_labels long
"""

_PseudoLabelsByView = Mapping[str, Sequence[pa.Table]]


@dataclass(frozen=True)
class _CriterionClassifier:
    """The calibrated per-view models for one criterion, and the coefficients that combine them."""

    models: Sequence[SparseModel]
    slopes: np.ndarray
    shift: float

    def margins(self, views: Mapping[str, pa.Array]) -> np.ndarray:
        return np.stack(
            [model.margins(views[v]) for model, v in zip(self.models, VIEWS)], axis=1
        )


@dataclass(frozen=True)
class QualityModel:
    """A model trained by :func:`cotrain`, which added ``n_pseudo_labels`` pseudo-labels."""

    judges: Mapping[str, _CriterionClassifier]
    metadata: Sequence[str]
    n_pseudo_labels: int

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score every row without a shuffle.

        Returns ``doc_id``, ``<criterion>_score`` (the probability of meeting the criterion),
        ``kept`` (true if no score is below ``threshold``) and the input ``document``. Null text is
        treated as empty, and a null or missing metadata column as a distinct value. Identical rows
        get identical scores.
        """
        score_columns = [f"{criterion}_score" for criterion in self.judges]
        classifiers = list(self.judges.values())

        def predict_probabilities(texts: pa.Array, fields: pa.Array) -> pa.Array:
            views = extract_view_features(texts, fields)
            scores = [
                sigmoid(clf.margins(views) @ clf.slopes + clf.shift)
                for clf in classifiers
            ]
            return list_array(
                [len(score_columns)] * len(texts), np.stack(scores, axis=1).ravel()
            )

        scores = F.arrow_udf(predict_probabilities, "array<double>")(
            "text", _metadata_array(docs, self.metadata)
        )
        return docs.select(
            "doc_id", scores.alias("scores"), row_as_struct(docs)
        ).select(
            "doc_id",
            *(F.col("scores")[i].alias(name) for i, name in enumerate(score_columns)),
            (F.array_min("scores") >= threshold).alias("kept"),
            "document",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Atomically publish this model as the current version at ``path``."""
        classifiers = []
        for criterion, classifier in self.judges.items():
            views = [
                (m.features.tolist(), m.weights.tolist(), float(m.bias))
                for m in classifier.models
            ]
            classifiers.append(
                (criterion, views, classifier.slopes.tolist(), classifier.shift)
            )
        row = classifiers, list(self.metadata), self.n_pseudo_labels
        publish(
            spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1),
            path,
            "quality model",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load the model most recently saved to ``path``."""
        row = spark.read.parquet(current_folder(spark, path)).first()
        classifiers = {}
        for criterion, views, slopes, intercept in row.judges:
            models = [
                SparseModel(np.int32(ids), np.float64(weights), bias)
                for ids, weights, bias in views
            ]
            classifiers[criterion] = _CriterionClassifier(
                models, np.array(slopes), intercept
            )
        return cls(classifiers, tuple(row.metadata), row.n_pseudo_labels)


def cotrain(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    exchanges: int = 2,
    min_confidence: float = 0.95,
    max_labelled: int = 10_000,
    pseudo_labels_per_class: int = 200,
    max_example_features: int = 4096,
) -> QualityModel:
    """Train a model on ``labels``, which has ``doc_id`` and a boolean column per quality criterion.

    The training set is bounded. It starts with up to ``max_labelled`` labelled documents, sampled
    by hash. In each of the ``exchanges`` rounds, each view adds about ``pseudo_labels_per_class``
    examples per class, sampled from the unlabelled documents it classifies with a probability of
    at least ``min_confidence``. Documents with more than ``max_example_features`` distinct words
    are excluded from training but can still be scored.

    Null labels, labels for unknown or null ids, and conflicting labels are ignored. Examples are
    deduplicated by text. Without any labels, every score is 0.5.
    """
    criteria = [name for name in labels.columns if name != "doc_id"]
    if not criteria:
        raise ValueError("the labels need at least one column besides doc_id")

    def extract_features(texts: pa.Array, fields: pa.Array) -> pa.Array:
        return pa.record_batch(extract_view_features(texts, fields)).to_struct_array()

    features_udf = F.arrow_udf(
        extract_features, "struct<content array<int>, metadata array<int>>"
    )
    views = features_udf("text", _metadata_array(docs, metadata_columns)).alias("views")
    with scratch_scope(docs.sparkSession):
        corpus = docs.select("doc_id", F.xxhash64("text").alias("key"), views)
        corpus = materialize(corpus.select("doc_id", "key", "views.*"))
        corpus = corpus.filter(F.size("content") <= max_example_features)
        resolved_labels = materialize(_resolve_labels(labels, criteria, corpus))
        labelled = _sample_labelled_examples(corpus, resolved_labels, max_labelled)

        pseudo_labels: list[pa.Table] = []
        classifiers = _fit_classifiers(labelled, pseudo_labels, len(criteria))
        for round_index in range(exchanges):
            candidates = _find_pseudo_label_candidates(
                corpus, resolved_labels, classifiers, min_confidence
            )
            pseudo_labels.append(
                _sample_pseudo_labels(
                    candidates, corpus, pseudo_labels_per_class, seed=round_index
                )
            )
            classifiers = _fit_classifiers(labelled, pseudo_labels, len(criteria))
    pa.default_memory_pool().release_unused()
    return QualityModel(
        dict(zip(criteria, classifiers)),
        tuple(metadata_columns),
        sum(map(len, pseudo_labels)),
    )


def _metadata_array(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    values = (
        column(name) if name in docs.columns else F.lit(None)
        for name in metadata_columns
    )
    return F.array(*(value.cast("string") for value in values)).cast("array<string>")


def _resolve_labels(
    labels: DataFrame, criteria: Sequence[str], corpus: DataFrame
) -> DataFrame:
    """Return ``(key, labels)`` for each labelled text, with conflicting labels set to null."""

    def merge_labels(values: Sequence[Column]) -> Column:
        return F.array(*(F.when(F.min(v) == F.max(v), F.min(v)) for v in values)).alias(
            "labels"
        )

    by_id = labels.groupBy("doc_id").agg(
        merge_labels([column(c).cast("boolean") for c in criteria])
    )
    by_text = corpus.select("doc_id", "key").join(by_id, "doc_id").groupBy("key")
    resolved_labels = by_text.agg(
        merge_labels([F.col("labels")[i] for i in range(len(criteria))])
    )
    return resolved_labels.filter("exists(labels, label -> label IS NOT NULL)")


def _sample_labelled_examples(
    corpus: DataFrame, labels: DataFrame, limit: int
) -> pa.Table:
    # Prefilter to about twice the limit, purely to reduce the input to the sort.
    candidates = labels.filter(
        _uniform_hash("labelled") < 2 * (limit + 100) / max(labels.count(), 1)
    )
    return _collect_with_features(
        candidates.orderBy(_uniform_hash("labelled"), "key").limit(limit), corpus
    )


def _find_pseudo_label_candidates(
    corpus: DataFrame,
    labels: DataFrame,
    classifiers: Sequence[_CriterionClassifier],
    min_confidence: float,
) -> DataFrame:
    """Return ``(key, criterion, teacher, label)`` for confident predictions on unlabelled texts."""

    def predict_margins(content: pa.Array, metadata: pa.Array) -> pa.Array:
        views = {"content": content, "metadata": metadata}
        margins = np.hstack([classifier.margins(views) for classifier in classifiers])
        return list_array(
            [margins.shape[1]] * len(margins), margins.astype(np.float32).ravel()
        )

    scored = corpus.select(
        "key", F.arrow_udf(predict_margins, "array<float>")(*VIEWS).alias("margins")
    )
    deduplicated = scored.groupBy("key").agg(F.min("margins").alias("margins"))
    predictions = deduplicated.join(labels, "key", "left_anti").select(
        "key", F.posexplode("margins")
    )
    confident = predictions.filter(
        F.abs("col") >= float(np.log(min_confidence / (1 - min_confidence)))
    )
    return materialize(
        confident.selectExpr(
            "key", "pos DIV 2 AS criterion", "pos % 2 AS teacher", "col > 0 AS label"
        )
    )


def _sample_pseudo_labels(
    candidates: DataFrame, corpus: DataFrame, per_class: int, seed: int
) -> pa.Table:
    """Sample about ``per_class`` candidates per criterion, teacher and label, with their features."""
    strata_columns = ["criterion", "teacher", "label"]
    # Safe to broadcast: there are only four strata per criterion.
    counts = F.broadcast(candidates.groupBy(strata_columns).count())
    sampled = candidates.join(counts, strata_columns).filter(
        _uniform_hash(seed) < per_class / F.col("count")
    )
    return _collect_with_features(sampled.drop("count"), corpus)


def _collect_with_features(sample: DataFrame, corpus: DataFrame) -> pa.Table:
    """Collect a bounded sample of texts, each with the view features of one matching document."""
    views = F.min(F.struct(*VIEWS)).alias("views")
    with_features = (
        corpus.join(F.broadcast(sample), "key").groupBy(sample.columns).agg(views)
    )
    return with_features.select(*sample.columns, "views.*").toArrow().sort_by("key")


def _uniform_hash(seed: int | str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(2**53)) / 2**53


def _fit_classifiers(
    labelled: pa.Table, pseudo_labels: Sequence[pa.Table], n_criteria: int
) -> list[_CriterionClassifier]:
    """Fit each view on the true labels and the other view's pseudo-labels, then calibrate."""
    classifiers = []
    for criterion in range(n_criteria):
        examples = labelled.append_column(
            "label", pc.list_element(labelled["labels"], criterion)
        )
        criterion_tables = [
            table.filter(pc.field("criterion") == criterion) for table in pseudo_labels
        ]
        tables_by_view = {
            view: [
                table.filter(pc.field("teacher") != view_index)
                for table in criterion_tables
            ]
            for view_index, view in enumerate(VIEWS)
        }
        classifiers.append(
            _fit_calibrated_classifier(
                examples.filter(examples["label"].is_valid()), tables_by_view
            )
        )
    return classifiers


def _fit_calibrated_classifier(
    examples: pa.Table, pseudo_labels: _PseudoLabelsByView
) -> _CriterionClassifier:
    """Fit the view models, then calibrate each one and their combination on out-of-fold margins."""
    margins, labels = _out_of_fold_margins(examples, pseudo_labels)
    models = []
    for model, view_margins in zip(
        _fit_view_models(examples, pseudo_labels), margins.T
    ):
        (slope,), intercept = calibrate(view_margins[:, None], labels)
        models.append(model.scaled(slope, intercept))
        view_margins[:] = view_margins * slope + intercept
    return _CriterionClassifier(models, *calibrate(margins, labels))


def _out_of_fold_margins(
    examples: pa.Table, pseudo_labels: _PseudoLabelsByView
) -> tuple[np.ndarray, np.ndarray]:
    """Return each view's log-odds for held-out examples, along with their labels."""
    fold_ids = examples["key"].to_numpy() % _NUM_FOLDS
    margins = []
    labels = []
    for fold in range(_NUM_FOLDS):
        models = zip(
            VIEWS, _fit_view_models(examples.filter(fold_ids != fold), pseudo_labels)
        )
        held_out = examples.filter(fold_ids == fold)
        margins.append(
            [model.margins(held_out[view].combine_chunks()) for view, model in models]
        )
        labels.append(held_out["label"].to_numpy().astype(bool))
        if sum(map(len, labels)) >= _CALIBRATION_SAMPLE_SIZE:
            break
    return np.hstack(margins).T, np.concatenate(labels)


def _fit_view_models(
    examples: pa.Table, pseudo_labels: _PseudoLabelsByView
) -> list[SparseModel]:
    return [
        SparseModel.fit(
            *_get_view_training_data([examples, *pseudo_labels[view]], view)
        )
        for view in VIEWS
    ]


def _get_view_training_data(
    tables: Sequence[pa.Table], view: str
) -> tuple[pa.Array, np.ndarray]:
    feature_chunks = [chunk for table in tables for chunk in table[view].chunks]
    labels = [table["label"].to_numpy().astype(bool) for table in tables]
    return pa.chunked_array(
        feature_chunks, tables[0][view].type
    ).combine_chunks(), np.concatenate(labels)
