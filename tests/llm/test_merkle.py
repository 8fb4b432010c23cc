"""Tests for comparing documents by Merkle root and locating edits by diffing their trees."""

from __future__ import annotations

import random

from hectoscope.llm.merkle import fingerprint_documents, locate_edits
from tests.llm.support import documents, edge_case_rows, random_text


def edits_between(spark, old_rows, new_rows):
    trees = (
        fingerprint_documents(documents(spark, rows)) for rows in (old_rows, new_rows)
    )
    return sorted(locate_edits(*trees).collect())


def test_fingerprints_match_if_and_only_if_texts_match(spark):
    texts = [
        *(row[1] for row in edge_case_rows()),
        "\n",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
    ]
    fingerprints = sorted(
        fingerprint_documents(documents(spark, enumerate(texts))).collect()
    )
    pairs = {
        (text or "", row.fingerprint)
        for text, row in zip(texts, fingerprints, strict=True)
    }
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({root for _, root in pairs})
    )


def test_locates_changed_paragraph_by_code_point_offsets(spark):
    old, new = (
        [(1, f"\U0001f37a\n{line}\nend"), (2, "same")] for line in ("second", "2nd")
    )
    assert edits_between(spark, old, new) == [
        (1, 1 - (7 + 4) / (13 + 10), [(2, 9, 2, 6)])
    ]


def test_locates_changed_sentence_in_single_line_text(spark):
    (diff,) = edits_between(spark, [(1, "One. Two? Three.")], [(1, "One. 2! Three.")])
    assert diff.edits == [(5, 10, 5, 8)]


def test_insertion_changes_one_branch_of_long_document(spark):
    lines = [random_text(seed, 5) for seed in range(5000)]
    old = "\n".join(lines)
    new = "\n".join([*lines[:9], "inserted", *lines[9:]])
    trees = fingerprint_documents(documents(spark, [(1, old), (1, new)])).collect()
    old_digests, new_digests = (set(row.tree.sections.digests) for row in trees)
    assert len(old_digests) > 400 and len(old_digests ^ new_digests) <= 3
    assert edits_between(spark, [(1, old)], [(1, new)])[0].edits == [
        (180, 180, 180, 189)
    ]


def test_applying_edits_reconstructs_new_text(spark):
    rng = random.Random(4)
    pool = ["", "", "é", *(random_text(seed, 2) for seed in range(25))]
    old_docs = [rng.choices(pool, k=rng.randrange(1, 60)) for _ in range(300)]
    shifted_docs = [old[rng.randrange(3) :] + old[:2] for old in old_docs]
    new_docs = [
        [rng.choice([line] * 30 + pool[:5]) for line in lines] for lines in shifted_docs
    ]
    old_docs, new_docs = (
        list(enumerate(map("\n".join, texts))) for texts in (old_docs, new_docs)
    )
    diffs = edits_between(spark, old_docs, new_docs)
    assert [row.doc_id for row in diffs] == [
        i for i in range(300) if old_docs[i] != new_docs[i]
    ]
    for doc_id, similarity, edits in diffs:
        text = old_docs[doc_id][1] + "\n"
        expected = new_docs[doc_id][1] + "\n"
        for old_start, old_end, new_start, new_end in reversed(edits):
            text = text[:old_start] + expected[new_start:new_end] + text[old_end:]
        assert text == expected and 0 <= similarity < 1


def test_self_diff_reports_only_ids_with_conflicting_texts(spark):
    assert [
        row[:2] for row in edits_between(spark, edge_case_rows(), edge_case_rows())
    ] == [(905, 0.0)]
    assert (
        edits_between(spark, [], edge_case_rows())
        == edits_between(spark, edge_case_rows(), [])
        == []
    )
