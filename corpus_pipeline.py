"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns. Null or empty text, null or duplicate ids and empty
tables are supported; see each operator's docstring for how they are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hectoscope.llm import queries
from hectoscope.llm.line_dedup import LineIndex
from hectoscope.llm.packing import pack_pieces
from hectoscope.llm.quality import cotrain
from hectoscope.llm.simhash import drop_near_duplicates
from hectoscope.session import build_session
from hectoscope.sources.commits import CommitLog
from hectoscope.sources.scratch import resolve_output_folder, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as junk or toxic by a classifier co-trained on ``labels``."""
    model = cotrain(docs, queries.read_quality_labels(spark, sf_dir))
    return model.score(docs).filter("kept").select("document.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by many documents, without dropping any document."""
    index = LineIndex.build(
        docs, queries.LEAST_LINE_CHARS, queries.LEAST_LINE_DOCUMENTS
    )
    return _with_updated_text(index.deduplicate(docs), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MOST_DIFFERING_BITS
    )


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document excerpt sampled in each epoch, keeping the document's id."""
    return _with_updated_text(queries.build_training_mix(docs).excerpts(), docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a sequence."""
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_source_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to its own subdirectory of ``output``, which the next stage reads.
    Reusing the ``output`` of an interrupted run resumes after the last completed stage, unless the
    ``documents`` or ``labels`` files have changed. Use a new output if other parameters change.
    """
    output = resolve_output_folder(spark, output, "corpus").rstrip("/")
    docs = queries.read_corpus_table(spark, sf_dir)
    input_version = f"{_table_fingerprint(docs)}_{_table_fingerprint(queries.read_corpus_table(spark, sf_dir, 'labels'))}"
    for name, stage in STAGES:
        commit_log = CommitLog(spark, f"{output}/{name}")
        if not commit_log.ends_with(input_version):
            with scratch_scope(spark), commit_log.commit(input_version) as folder:
                stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(commit_log[-1])
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the stages' results")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output).drop("ids").show()


def _table_fingerprint(df: DataFrame) -> str:
    """Hash the path, size and modification time of a table's files without reading data columns."""
    meta = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        meta["file_path"], meta["file_size"], meta["file_modification_time"]
    )
    file_hashes = df.select(file_hash.alias("mark")).distinct()
    return file_hashes.selectExpr("hex(nvl(bit_xor(mark), 0))").first()[0]


def _with_updated_text(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``document`` with its new ``text``, updating ``n_chars`` if the text changed."""
    fields = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        fields["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    changed = F.expr("text != nvl(document.text, '')")
    document = F.col("document")
    for name, value in fields.items():
        old_value = F.col("document")[name]
        document = document.withField(name, F.when(changed, value).otherwise(old_value))
    return results.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    main()
