from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from erario.sources import files, workspace
from erario.sources.merged import MergedTable
from erario.sources.published import PublishedLayer
from erario.sources.tables import Tables, run_concurrently, read_tables
from tests.support import get_modification_times, make_df, rows, make_string_table


def test_overwrite_preserves_snapshot_for_existing_readers(spark, layer):
    first_version = layer.write("numbers", spark.range(2))
    layer.write("numbers", first_version.union(first_version))
    assert (first_version.count(), layer.read("numbers").count()) == (2, 4)
    assert layer.superseded() == [f"{layer.root}/numbers/v00000001"]


def test_failed_write_preserves_previous_version(spark, layer):
    layer.write("numbers", spark.range(2))
    with pytest.raises(Exception, match="lost"):
        layer.write(
            "numbers", spark.range(9).filter("assert_true(id < 5, 'lost') IS NULL")
        )
    assert layer.read("numbers").count() == 2
    assert layer.superseded() == []
    assert (
        layer.write("numbers", spark.range(3)).count()
        == layer.read("numbers").count()
        == 3
    )


def test_clear_drops_tables_without_deleting_files(spark, layer):
    layer.write("old", spark.range(1))
    layer.write("kept", spark.range(1))
    mtimes_before = get_modification_times(layer.root)
    layer.clear(keep=["kept"])
    assert list(layer.tables()) == ["kept"]
    assert mtimes_before.items() <= get_modification_times(layer.root).items()
    with pytest.raises(FileNotFoundError, match="no table old"):
        layer.read("old")


def publish(
    layer: PublishedLayer, divisors: dict[str, int], inputs: int = 0, **options
) -> list[str]:
    def write_tables(build) -> None:
        for name, divisor in divisors.items():
            if build.is_due(name, {"size": divisor, "other": inputs}):
                build.write(name, layer.spark.range(10 // divisor, numPartitions=1))

    return layer.rebuild(write_tables, **options)


def count_published_rows(layer: PublishedLayer) -> dict[str, int]:
    return {
        path.name: len(pq.read_table(path)) for path in Path(layer.root).glob("[!_]*")
    }


def test_rebuild_keeps_paths_stable_and_publishes_only_changed_tables(spark, tmp_path):
    layer = PublishedLayer(spark, str(tmp_path))
    assert publish(layer, {"a": 1, "b": 2, "gone": 5}) == ["a", "b", "gone"]
    layer.register_views("published_")
    mtimes_before = get_modification_times(tmp_path / "a")
    assert publish(layer, {"a": 1, "b": 20}, reuse=True) == ["b"]
    assert publish(layer, {"a": 1, "b": 20}, inputs=1, reuse=True) == []
    assert get_modification_times(tmp_path / "a") == mtimes_before
    assert (
        count_published_rows(layer) == {"a": 10, "b": 0}
        and spark.table("published_b").isEmpty()
    )
    assert publish(layer, {"a": 1, "b": 20}, inputs=1) == ["a", "b"]


def test_interrupted_rebuild_is_atomic(spark, tmp_path, monkeypatch):
    layer = PublishedLayer(spark, str(tmp_path))
    original_move = files.move
    move_outcomes = iter([1, 1, 1, 0])
    publish(layer, {"a": 1, "b": 1})
    with pytest.raises(ZeroDivisionError):
        publish(layer, {"a": 2, "b": 0})
    assert count_published_rows(layer) == {"a": 10, "b": 10}

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "move",
            lambda *args: 1 / next(move_outcomes) and original_move(*args),
        )
        publish(layer, {"a": 5, "b": 5})
    assert [df.count() for df in layer.tables().values()] == [2, 2]
    assert files.delete_owned_paths(spark, layer.superseded()) == []
    assert publish(layer, {"a": 5, "b": 5}, reuse=True) == []
    assert count_published_rows(layer) == {"a": 2, "b": 2}
    assert layer.stored_bytes("a") == files.size(spark, layer.path("a"))


def test_cleanup_deletes_only_directories_created_by_this_process(spark, layer):
    unowned_dir = Path(layer.root, "numbers", "v00000001")
    unowned_dir.mkdir(parents=True)
    for _ in range(2):
        layer.write("numbers", spark.range(1))
    assert files.delete_owned_paths(spark, layer.superseded()) == [str(unowned_dir)]
    assert sorted(path.name for path in unowned_dir.parent.iterdir()) == [
        "v00000001",
        "v00000003",
    ]


def test_merge_replaces_all_rows_for_matching_keys(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "key string, n bigint", ["key"], fan_in=2)
    for batch_id, keys in enumerate(
        [["a", "a", "b", None], ["a", None], ["c", "c", "b"]]
    ):
        table.merge(make_df(spark, key=keys, n=[batch_id] * len(keys)))
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", 2), ("c", 2), (None, 1)]
    assert rows(table.read(among=make_df(spark, key=["b", None]))) == [
        ("b", 2),
        (None, 1),
    ]
    assert len(table.superseded()) == 1


def test_read_tables_merges_schemas_across_files(spark, tmp_path):
    table_dir = tmp_path / "drifting.parquet"
    table_dir.mkdir()
    pq.write_table(make_string_table([{"a": "1"}]), table_dir / "first.parquet")
    pq.write_table(
        make_string_table([{"a": "2", "b": "3"}]), table_dir / "second.parquet"
    )
    tables = read_tables(spark, str(tmp_path))
    assert rows(tables["drifting"]) == [("1", None), ("2", "3")]
    with pytest.raises(KeyError, match="no table absent"):
        tables["absent"]


def test_table_is_built_once_under_concurrent_access(spark):
    calls = []
    tables = Tables(spark, {"numbers": lambda: calls.append(1) or spark.range(1)})
    tables.fetch(*["numbers"] * 8)
    assert calls == [1]


def test_concurrent_jobs_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "finance")
    assert run_concurrently(spark, sc.getLocalProperty, ["team"] * 2) == ["finance"] * 2


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    path = str(tmp_path / "new [folder]" / "note.json")
    for text in ("first", "año"):
        files.write_json(spark, path, {"text": text})
    assert files.read_json(spark, path) == {"text": "año"}
    assert files.find_paths(spark, str(Path(path).parent), "*") == ["note.json"]


def make_stub_session(checkpoint_dir: str | None, master: str) -> SimpleNamespace:
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=sc
    )


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert (
        workspace.shared_folder(make_stub_session("hdfs:///work", "yarn"))
        == "hdfs:///work"
    )
    assert workspace.allocate_temp_path(spark, "test").startswith(
        workspace.shared_folder(spark)
    )


def test_step_cleans_up_only_its_own_intermediate_files(spark):
    existing_df = workspace.materialize(spark.range(1))
    with workspace.step(spark):
        (step_df,) = run_concurrently(spark, workspace.materialize, [existing_df])
        assert step_df.count() == 1
    assert not files.exists(spark, step_df.inputFiles()[0])
    assert workspace.materialize(existing_df).count() == 1


def test_workspace_falls_back_to_local_dir_only_in_local_mode():
    assert workspace.shared_folder(make_stub_session(None, "local[2]")).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(make_stub_session(None, "yarn"))


def test_fits_broadcast_uses_input_file_sizes(spark, configure):
    materialized_df = workspace.materialize(spark.range(1000))
    size_bytes = sum(files.size(spark, path) for path in materialized_df.inputFiles())
    configure({workspace.BROADCAST_LIMIT: str(size_bytes)})
    assert workspace.fits_broadcast(materialized_df)
    assert not workspace.fits_broadcast(
        materialized_df.union(materialized_df).filter("id = 1")
    )
    assert not workspace.fits_broadcast(
        spark.createDataFrame([(1,)], "unknown_size int")
    )
