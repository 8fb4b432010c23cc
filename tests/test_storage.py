"""Tests for result storage: atomic overwrites, upserts, report formats and scratch space."""

from __future__ import annotations

from math import inf, nan
from pathlib import Path
from types import SimpleNamespace

import pytest

from hectoscope.functions.frames import literal_frame
from hectoscope.session import run_in_parallel
from hectoscope.sources.commits import (
    CommitLog,
    ConcurrentWriteError,
    current_folder,
    publish,
)
from hectoscope.sources.reports import FORMAT_OPTIONS, Report
from hectoscope.sources.scratch import materialize, scratch_scope, get_shared_folder
from hectoscope.sources.tables import TableStore, superseded_folders
from tests.support import assert_rows, assert_same_table, metered, settings


def pairs(spark, *rows):
    return literal_frame(spark, rows, k="int", v="string")


def test_publish_supersedes_previous_result_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    previous_df = publish(pairs(spark, (1, "old")), str(tmp_path), "pairs")
    publish(pairs(spark, (2, "new")), str(tmp_path), "pairs")
    assert_rows(spark.read.parquet(current_folder(spark, str(tmp_path))), [(2, "new")])
    assert_rows(previous_df, [(1, "old")])
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (
        superseded_folders(spark, str(tmp_path))
        == CommitLog(spark, str(tmp_path)).folders[:1]
    )


@pytest.mark.parametrize("stop", [RuntimeError, KeyboardInterrupt])
def test_interrupted_commit_is_rolled_back(spark, tmp_path, stop):
    publish(pairs(spark, (1, "old")), str(tmp_path), "pairs")
    with pytest.raises(stop), CommitLog(spark, str(tmp_path)).commit() as folder:
        pairs(spark, (2, "half")).write.parquet(folder)
        raise stop
    assert_rows(spark.read.parquet(current_folder(spark, str(tmp_path))), [(1, "old")])
    assert len(list(tmp_path.glob("0*"))) == 1


def test_orphaned_folder_is_listed_as_unfinished_then_superseded(spark, tmp_path):
    orphaned_folder = tmp_path / "00000000-run-0123456789abcdef"
    orphaned_folder.mkdir()
    assert CommitLog(spark, str(tmp_path)).unfinished() == [str(orphaned_folder)]
    assert superseded_folders(spark, str(tmp_path)) == []
    publish(pairs(spark, (1, "new")), str(tmp_path), "pairs")
    assert superseded_folders(spark, str(tmp_path)) == [str(orphaned_folder)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), second.transaction():
        second.upsert("t", pairs(spark, (1, "second")), ["k"])
        with first.transaction():
            first.upsert("t", pairs(spark, (1, "first")), ["k"])
    assert_rows(TableStore(spark, str(tmp_path)).read("t"), [(1, "first")])
    assert len(list(tmp_path.glob("0*"))) == 1


def test_small_change_sets_are_merged_without_rewriting_the_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), indexed={"t": "k"})
    with store.transaction():
        store.replace(
            "t", spark.range(50_000).selectExpr("int(id) AS k", "md5(string(id)) AS v")
        )
    with settings(spark, {"spark.hectoscope.changeSetsBeforeRewrite": "3"}):
        for n in range(7):
            with store.transaction():
                store.upsert(
                    "t",
                    pairs(spark, (n % 2, str(n))),
                    ["k"],
                    pairs(spark, (n + 2, None)),
                )
    reopened = TableStore(spark, str(tmp_path), indexed={"t": "k"})
    active_dirs = {
        str(Path(uri[len("file://") :]).parents[2])
        for uri in reopened.read("t").inputFiles()
    }
    assert (
        store.log[0] in active_dirs
        and len(active_dirs) <= 3
        and reopened.read("t").count() == 49_993
    )
    assert superseded_folders(spark, str(tmp_path)) == sorted(
        set(store.log) - active_dirs
    )
    assert_rows(
        reopened.lookup("t", spark.range(-3, 9).toDF("k")), [(0, "6"), (1, "5")]
    )
    assert reopened.lookup("t", spark.range(9, 10**5, 7).toDF("k")).count() == 7142


def test_merge_on_read_shuffles_only_keys(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    df = spark.range(50_000).selectExpr("id DIV 50 AS k")
    for version, predicate in enumerate(["true", "k >= 100", "k >= 300"]):
        with store.transaction():
            store.upsert(
                "t", df.filter(predicate).selectExpr("k", f"{version} AS v"), ["k"]
            )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), metered(
        spark
    ) as metrics:
        assert_rows(
            store.read("t").groupBy("v").count(), [(0, 5000), (1, 10_000), (2, 35_000)]
        )
    assert metrics["shuffled"] < 5000


@pytest.mark.parametrize("most_keys", ["100", "1000"])
def test_sparse_key_lookup_avoids_full_table_shuffle(spark, tmp_path, most_keys):
    store = TableStore(spark, str(tmp_path), indexed={"t": "k"})
    with store.transaction():
        store.replace("t", spark.range(50_000).selectExpr("int(id) AS k", "'old' AS v"))
    with store.transaction():
        store.upsert(
            "t", pairs(spark, (0, "new"), (1, "new")), ["k"], pairs(spark, (100, None))
        )
    broadcast_config = {
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.hectoscope.maxBroadcastKeys": most_keys,
    }
    with settings(spark, broadcast_config), metered(spark) as metrics:
        matched_df = store.lookup("t", spark.range(-500, 50_000, 100).toDF("k"))
        assert_rows(
            matched_df, [(0, "new"), *((k, "old") for k in range(200, 50_000, 100))]
        )
    assert metrics["shuffled"] < 5000


def test_current_folder_raises_without_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current_folder(spark, str(tmp_path))


@pytest.mark.parametrize(
    "change_sets", ["50", "2"], ids=["merged on read", "written out whole"]
)
def test_upserts_replace_all_rows_of_a_key(spark, tmp_path, change_sets):
    store = TableStore(spark, str(tmp_path))
    batches = [
        (pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e")), None),
        (
            pairs(spark, (1, "f"), (5, "g")),
            pairs(spark, (1, None), (2, None), (3, None)),
        ),
        (pairs(spark, (5, "h"), (5, "i"), (3, "back")), None),
        (pairs(spark), None),
    ]
    with settings(spark, {"spark.hectoscope.changeSetsBeforeRewrite": change_sets}):
        for updates_df, deletes_df in batches:
            with store.transaction():
                store.upsert("t", updates_df, ["k"], deletes_df)
    expected = [(1, "f"), (3, "back"), (4, "e"), (5, "h"), (5, "i")]
    assert_rows(store.read("t"), expected)
    assert_rows(TableStore(spark, str(tmp_path)).read("t"), expected)
    expected_superseded = store.log.folders[:2] if change_sets == "2" else []
    assert superseded_folders(spark, str(tmp_path)) == expected_superseded


def test_multi_table_transaction_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction():
        store.append("log", pairs(spark, (1, "a")))
    with pytest.raises(RuntimeError, match="stop"), store.transaction():
        store.append("log", pairs(spark, (2, "b")))
        store.replace("other", pairs(spark, (3, "c")))
        raise RuntimeError("stop")
    assert_rows(store.read("log"), [(1, "a")])
    assert not store.has("other")
    with pytest.raises(RuntimeError, match="inside a transaction"):
        store.append("log", pairs(spark))


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_report_round_trips_in_every_format(spark, tmp_path, file_format):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"\\',
        "two\nlines\r\nthree\t",
        "\U0001f37a",
        "null",
        "#1",
    ]
    numbers = [0.1 + 0.2, None, 1e-300, -inf, inf, nan, -0.0, 2.0**70]
    rows = [
        ("one", 2**62 + i, text, x) for i, (text, x) in enumerate(zip(texts, numbers))
    ]
    rows += [("two", None, text, None) for text in (None, r"\N", r"\\N")]
    df = literal_frame(
        spark, rows, dataset="string", n="bigint", text="string", x="double"
    )
    report = Report(spark, str(tmp_path), file_format)
    report.write_all([("full", lambda: df), ("void", lambda: df.filter("n < 0"))])
    assert_same_table(report.read("full"), df)
    assert report.read("void").isEmpty()
    assert_rows(
        report.contents(),
        [
            ("one", "full", 8, f"{tmp_path}/one/full"),
            ("two", "full", 3, f"{tmp_path}/two/full"),
        ],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["one", "two"]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, [lambda: materialize(spark.range(3))])
        paths = [Path(uri.removeprefix("file://")) for uri in scoped_df.inputFiles()]
        assert all(
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for path in paths
        )
    assert paths and not any(path.exists() for path in paths)
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
