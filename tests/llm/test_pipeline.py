"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from hectoscope.sources.commits import current_folder
from hectoscope.sources.scratch import materialize
from tests.llm.support import document_table, documents, edge_case_rows
from tests.support import assert_rows, assert_same_table

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def output(spark, larger_sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("corpus"))
    corpus_pipeline.run(spark, larger_sample, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def stages(spark, larger_sample, output):
    stage_dirs = [current_folder(spark, f"{output}/{name}") for name in STAGE_NAMES]
    return [
        pq.read_table(x).to_pandas()
        for x in [f"{larger_sample}/documents.parquet", *stage_dirs]
    ]


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    stages, larger_sample
):
    labels = pq.read_table(f"{larger_sample}/labels.parquet").to_pandas()
    retained = labels.doc_id.isin(stages[1].doc_id)
    assert retained[(labels.quality == 1) & (labels.toxic == 0)].mean() >= 0.98
    assert (
        retained[labels.quality == 0].mean() <= 0.1
        and retained[labels.toxic == 1].mean() <= 0.5
    )


def test_each_stage_transforms_previous_stage_output(stages):
    raw, filtered, trimmed, deduped, mixed, pieces = stages
    for table in (filtered, trimmed, deduped, mixed):
        assert (
            list(table) == list(raw) and (table.n_chars == table.text.str.len()).all()
        )

    def max_line_doc_freq(table):
        line_sets = (
            {line.strip().lower() for line in text.split("\n")} for text in table.text
        )
        return max(
            Counter(x for lines in line_sets for x in lines if len(x) >= 40).values()
        )

    assert set(trimmed.doc_id) == set(filtered.doc_id) and max_line_doc_freq(
        trimmed
    ) < 5 <= max_line_doc_freq(filtered)
    assert deduped.text.is_unique and 0.85 * len(trimmed) < len(deduped) < len(trimmed)
    n_words = [
        sum(len(text.split()) for text in table.text) for table in (deduped, mixed)
    ]
    assert (
        set(mixed.doc_id) <= set(deduped.doc_id)
        and abs(n_words[1] - 1.5 * n_words[0]) <= 10
    )
    assert Counter(pieces.doc_id[pieces.piece == 0]) == Counter(mixed.doc_id)
    assert pieces.groupby("sequence_id").length.sum().max() <= 4096


def test_rerun_reuses_completed_stages(spark, larger_sample, output, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in STAGE_NAMES]
    )
    expected = spark.read.parquet(current_folder(spark, f"{output}/{STAGE_NAMES[-1]}"))
    assert_same_table(corpus_pipeline.run(spark, larger_sample, output), expected)


def test_completed_stages_are_recomputed_when_input_changes(
    spark, tmp_path, monkeypatch
):
    def filter_labelled(spark, docs, input_dir):
        return docs.join(
            spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id", "semi"
        )

    def write_and_run(name, table):
        pq.write_table(table, tmp_path / f"{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).select(
            "text"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", filter_labelled), ("second", filter_labelled)],
    )
    pq.write_table(pa.table({"doc_id": [1]}), tmp_path / "labels.parquet")
    assert_rows(write_and_run("documents", document_table([])), [])
    raw_docs = document_table([(1, "one"), (2, "two")]).append_column(
        "_metadata", [["a", "b"]]
    )
    assert_rows(write_and_run("documents", raw_docs), [("one",)])
    assert_rows(write_and_run("labels", pa.table({"doc_id": [2, 3]})), [("two",)])


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_cases_and_preserves_schema(
    spark, tmp_path, name, stage, rows
):
    labels = pa.table(
        {"doc_id": [903, 905, None], "quality": [1, 1, 0], "toxic": [0, None, 1]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = materialize(documents(spark, rows))
    result = materialize(stage(spark, docs, str(tmp_path)))
    assert result.isEmpty() == (not rows)
    if name != STAGE_NAMES[-1]:
        assert (
            result.dtypes == docs.dtypes
            and result.where("document != 'mine'").isEmpty()
        )
