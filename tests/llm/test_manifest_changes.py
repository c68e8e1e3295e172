"""Test manifest diffs against a direct comparison of the underlying rows."""

from collections import Counter

import pytest

from sensorframe.llm.manifest import (
    Manifest,
    diff_manifests,
    corpus_changes,
    write_manifest,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"
)


def reference_manifest_changes(old_rows: list[tuple], new_rows: list[tuple]) -> Counter:
    old_keys, new_keys = ({row[:2] for row in rows} for rows in (old_rows, new_rows))
    changed_keys = {
        row[:2]
        for row in (Counter(old_rows) - Counter(new_rows))
        + (Counter(new_rows) - Counter(old_rows))
    }
    change_types = {
        key: (
            "added"
            if key not in old_keys
            else "removed" if key not in new_keys else "altered"
        )
        for key in changed_keys
    }
    return Counter(
        (source, doc_id, change_type)
        for (doc_id, source), change_type in change_types.items()
    )


def test_detects_added_removed_altered_moved_and_duplicated_documents(spark, tmp_path):
    old_rows = [
        (doc_id, ("web", "books", None, "", "gone")[doc_id % 5], "en", 1, "x")
        for doc_id in range(40)
    ]
    new_rows = [
        row for row in old_rows if row[1] != "gone" and row[0] not in (0, 2, 5, 8)
    ]
    old_rows += [(None, "web", None, None, None)]
    new_rows += [
        (2, None, "en", 1, "y"),
        (5, "news", "en", 1, "x"),
        (8, "", None, 1, "x"),
    ]
    new_rows += [(99, "web", "en", 0, ""), old_rows[10]]
    old_manifest = write_manifest(
        spark.createDataFrame(old_rows, DOCUMENTS_SCHEMA),
        f"{tmp_path}/manifest",
        arity=2,
    )
    spark.createDataFrame(new_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    changes = corpus_changes(spark, str(tmp_path), str(tmp_path)).collect()
    assert Counter(map(tuple, changes)) == reference_manifest_changes(
        old_rows, new_rows
    )
    assert {row.change for row in changes} == {"added", "removed", "altered"}
    assert diff_manifests(old_manifest, old_manifest).collect() == []

    empty_manifest = write_manifest(
        spark.createDataFrame([], DOCUMENTS_SCHEMA), f"{tmp_path}/empty", arity=2
    )
    assert Counter(
        map(tuple, diff_manifests(empty_manifest, old_manifest).collect())
    ) == reference_manifest_changes([], old_rows)


def test_rejects_manifests_with_different_fields(spark):
    with pytest.raises(ValueError, match="same fields"):
        diff_manifests(
            Manifest(spark, "old", ["text"], 3, 6),
            Manifest(spark, "new", ["text", "lang"], 3, 6),
        )
