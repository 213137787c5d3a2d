"""Tests for atomic loads, audit logging and the scratch directory."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest

from starmill import LoadRefused, Warehouse
from starmill.schemas import BIGINT, columns
from starmill.session import run_in_parallel
from starmill.sources import layers
from starmill.sources.folders import Folder
from starmill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    releases_scratch,
    scratch_folder,
    scratch_scope,
)
from tests.helpers import rows, table


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house [1]"))


@pytest.fixture
def layer(warehouse):
    return warehouse.layer(
        "numbers", {"a": columns(id=BIGINT), "b": columns(id=BIGINT)}
    )


def get_row_counts(snapshot):
    return {name: df.count() for name, df in snapshot.items()}


def populate_layer(layer, **row_counts):
    with layer.load() as load:
        for name, count in row_counts.items():
            load.replace(name, layer.spark.range(count))


def test_declared_tables_start_empty_and_typed(layer):
    assert get_row_counts(layer.current()) == {"a": 0, "b": 0}
    assert layer.current()["a"].dtypes == [("id", "bigint")]


def test_commits_from_other_writers_are_visible_without_relisting(
    warehouse, layer, monkeypatch
):
    other_writer = warehouse.layer(layer.name, layer.schemas)
    populate_layer(layer, a=1)
    assert layer.current().version == other_writer.current().version == 1

    monkeypatch.setattr(
        Folder, "last_name", lambda *_: pytest.fail("The commits were listed again.")
    )
    populate_layer(other_writer, a=2)
    populate_layer(other_writer, b=3)
    assert get_row_counts(layer.current()) == {"a": 2, "b": 3}


def test_load_is_visible_only_after_commit_and_preserves_open_snapshots(layer):
    populate_layer(layer, a=1, b=2)
    snapshot_before = layer.current()
    with layer.load() as load:
        assert load.replace("a", layer.spark.range(5)) == 5
        assert get_row_counts(layer.current()) == {"a": 1, "b": 2}
    assert get_row_counts(layer.current()) == {"a": 5, "b": 2}
    assert get_row_counts(snapshot_before) == {"a": 1, "b": 2}


@pytest.mark.parametrize(
    ("error", "status"),
    [(LoadRefused("bad data"), "refused"), (OSError("disk full"), "failed")],
)
def test_failed_load_is_rolled_back_and_audited(warehouse, layer, error, status):
    populate_layer(layer, a=1, b=2)
    with pytest.raises(type(error)), layer.load(attempt=2) as load:
        load.replace("a", layer.spark.range(5))
        raise error

    assert get_row_counts(layer.current()) == {"a": 1, "b": 2}
    assert layer.unused_folders() == []
    audit_df = warehouse.audit.read()
    assert set(
        rows(audit_df.select("status", "table_name", "rows", "error", "notes.attempt"))
    ) == {
        ("loaded", "a", 1, None, None),
        ("loaded", "b", 2, None, None),
        ("loaded", None, 3, None, None),
        (status, "a", 5, str(error), "2"),
        (status, None, 5, str(error), "2"),
    }
    assert all(
        row.seconds == (row.ended - row.started).total_seconds() > 0
        for row in audit_df.collect()
    )


def test_second_commit_of_concurrent_loads_fails(layer):
    with pytest.raises(RuntimeError, match="Another load"), layer.load() as stale_load:
        stale_load.replace("a", layer.spark.range(9))
        populate_layer(layer, b=3)
    assert get_row_counts(layer.current()) == {"a": 0, "b": 3}


def test_append_is_idempotent_per_part(layer):
    for part, count in (("monday", 2), ("tuesday", 3), ("monday", 50)):
        with layer.load() as load:
            load.append("a", layer.spark.range(count), part)
    assert get_row_counts(layer.current())["a"] == 5


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_compaction_bounds_part_count_without_rewriting_large_part(
    layer, monkeypatch, keys
):
    monkeypatch.setattr(layers, "PARTS_BEFORE_COMPACTION", 3)
    expected = []
    for batch_id, batch_keys in enumerate(
        [[None, *range(99)], *([None, n % 3, n % 3] for n in range(9))]
    ):
        with layer.load() as load:
            load.extend(
                "c",
                table(
                    layer.spark,
                    [(key, batch_id) for key in batch_keys],
                    "key int, batch int",
                ),
                keys,
            )
        expected = [row for row in expected if not keys or row[0] not in batch_keys] + [
            (key, batch_id) for key in batch_keys
        ]
        assert len(layer.current().parts("c")) <= 4
    assert rows(layer.current()["c"]) == Counter(expected)
    assert "version-1" in layer.current().parts("c")


def test_superseded_loads_are_listed_but_not_removed(layer):
    populate_layer(layer, a=1)
    populate_layer(layer, a=2)
    (superseded_path,) = layer.unused_folders()
    assert os.path.isdir(superseded_path.removeprefix("file:"))


def test_parallel_writes_complete_before_error_is_raised(spark):
    completed_counts = []

    def write(num_rows):
        if num_rows == 0:
            raise OSError("disk full")
        completed_counts.append(materialize(spark.range(num_rows)).count())

    with pytest.raises(OSError, match="disk full"):
        run_in_parallel(spark, write, range(3))
    assert sorted(completed_counts) == [1, 2]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )

    paths_before = set(tmp_path.iterdir())
    assert (
        releases_scratch(lambda df: materialize(materialize(df)))(
            session.range(3)
        ).count()
        == 3
    )
    assert len(set(tmp_path.iterdir()) - paths_before) == 1


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, materialize, [outer_df])
        files = [file.removeprefix("file:") for file in scoped_df.inputFiles()]
        assert files and all(map(os.path.exists, files))
    assert not any(map(os.path.exists, files))
    assert outer_df.count() == materialize(outer_df).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session)
