from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from starcast.session import run_concurrently
from starcast.sources import versions
from starcast.sources.batch_store import BatchStore, TableSpec, make_sum_merge
from starcast.sources.versions import (
    VersionedFolder,
    publish_table,
    read_published_table,
)
from starcast.workspace import (
    RollingCheckpointer,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.helpers import assert_rows, make_df, physical_plan

TABLES = {
    "totals": TableSpec("key string, n bigint", make_sum_merge("key")),
    "log": TableSpec("key string"),
}


def make_counts_df(spark, *keys):
    return make_df(spark, [(key, 1) for key in keys], "key string, n int")


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert all(file.exists() for file in get_input_files(scoped_df))
    assert not any(file.exists() for file in get_input_files(scoped_df))
    assert outer_df.count() == 3
    assert all(
        file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for file in get_input_files(outer_df)
    )


def test_rolling_checkpointer_retains_only_latest_checkpoints(spark):
    checkpointer = RollingCheckpointer(keep=2)
    files_per_checkpoint = [
        get_input_files(checkpointer(spark.range(3))) for _ in range(4)
    ]
    assert [all(file.exists() for file in files) for files in files_per_checkpoint] == [
        False,
        False,
        True,
        True,
    ]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_read_published_table_returns_latest_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_published_table(spark, str(tmp_path))
    first_version_df = publish_table(spark.range(2), str(tmp_path))
    publish_table(spark.range(5), str(tmp_path))
    assert (
        first_version_df.count(),
        read_published_table(spark, str(tmp_path)).count(),
    ) == (2, 5)


def test_concurrent_write_conflict_raises(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), folder.publish():
        publish_table(spark.range(1), str(tmp_path))
    assert len(folder.versions()) == 1


def test_finds_latest_version_without_listing_old_versions(
    spark, tmp_path, monkeypatch
):
    folder = VersionedFolder(spark, str(tmp_path))
    version_numbers = [0, 1, 255, 256, 1000, 30_000]
    for number in version_numbers:
        with folder.publish(number):
            pass
    assert [version.number for version in folder.versions()] == version_numbers
    assert [version.number for version in folder.newest_first(999)] == [256, 255, 1, 0]

    listed_paths = []
    original_list_names = versions.list_names
    monkeypatch.setattr(
        versions,
        "list_names",
        lambda spark, path: listed_paths.append(path)
        or original_list_names(spark, path),
    )
    assert folder.next_number() == 30_001 and len(listed_paths) == 2

    # Simulate a writer that crashed after creating a page directory but before writing its first entry.
    (tmp_path / "_published" / "000000999").mkdir()
    assert folder.current().number == 30_000


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES)
    assert store.read("totals").count() == 0
    for _ in range(2):
        store.commit(
            0,
            totals=make_counts_df(spark, "a", "b"),
            log=make_counts_df(spark, "a", "b"),
        )
    failing_df = spark.range(1).selectExpr("string(raise_error('disk full')) AS key")
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(1, totals=make_counts_df(spark, "a"), log=failing_df)
    assert_rows(store.read("totals"), [("a", 1), ("b", 1)])

    store.commit(1, totals=make_counts_df(spark, "a"))
    assert_rows(store.read("totals"), [("a", 2), ("b", 1)])
    assert_rows(
        store.read(
            "totals", keys=make_counts_df(spark, "a", "a").select("key"), as_of=0
        ),
        [("a", 1)],
    )
    assert store.read("log").count() == 2


def test_snapshots_reduce_files_read_without_changing_results(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path), TABLES, snapshot_every=3)
    for batch_id in range(5):
        store.commit(
            batch_id, totals=make_counts_df(spark, "a"), log=make_counts_df(spark, "a")
        )
    assert_rows(store.read("totals"), [("a", 5)])
    assert_rows(store.read("totals", as_of=1), [("a", 2)])
    assert store.read("log").count() == 5
    folders = {file.parent.parent for file in get_input_files(store.read("totals"))}
    assert {(folder.parent.name, int(folder.name[:9])) for folder in folders} == {
        ("snapshots", 3),
        ("batches", 4),
    }
    assert {
        file.parent.parent for file in get_input_files(store.read("log"))
    } == folders


def test_read_prunes_unselected_partitions(spark, tmp_path):
    store = BatchStore(
        spark, str(tmp_path), {"log": TableSpec("key string", partition="length(key)")}
    )
    for batch_id, keys in enumerate([["a", "bb"], [], ["cc", "ddd"]]):
        store.commit(batch_id, log=make_counts_df(spark, *keys))
    pruned_df = store.read("log", parts=[2, 9])
    assert_rows(pruned_df, [("bb",), ("cc",)])
    assert "PartitionFilters: [part#" in physical_plan(pruned_df)
