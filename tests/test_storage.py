from unittest.mock import Mock

import pytest

from clickloom.plans.storage import Location, ScratchTable, get_checkpoint_dir, spread
from clickloom.sources.output import new_version
from tests.helpers import assert_rows_equal, get_executed_plan


def test_checkpoint_dir_uses_configured_path(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert get_checkpoint_dir(spark).exists()
    assert configured_dir is None or get_checkpoint_dir(spark).path.startswith(
        Location(spark, configured_dir).qualified()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_storage_path_lists_directory_entries(spark, tmp_path):
    directory = Location(spark, str(tmp_path / "a, b"))
    assert directory.names() == Location(spark, str(tmp_path)).names() == []
    for name in ("x,y", "b c"):
        (directory / name).create(b"content")
    assert directory.names() == ["b c", "x,y"]
    with pytest.raises(FileExistsError):
        (directory / "x,y").create(b"other content")


def test_dropping_scratch_table_deletes_only_its_files(spark):
    retained_table = ScratchTable(spark.range(3), "test")
    dropped_table = ScratchTable(spark.range(3), "test")
    files = dropped_table.rows.inputFiles()
    dropped_table.drop()
    assert not Location(spark, files[0]).exists()
    assert retained_table.rows.count() == 3


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
    assert "Exchange" not in get_executed_plan(
        spread(spark.range(0, 100, 1, cores * 3))
    )


def test_rerun_supersedes_previous_version(spark, output):
    output.write("numbers", spark.range(5))
    first_version_path = output.path("numbers")
    output.write("numbers", spark.range(2))
    assert_rows_equal(output.read("numbers"), [(0,), (1,)])
    assert spark.read.parquet(output.path("numbers")).count() == 2
    assert spark.read.parquet(first_version_path).count() == 5


def test_interrupted_write_is_not_visible_to_readers(spark, output):
    output.write("numbers", spark.range(2))
    with pytest.raises(InterruptedError), new_version(
        output.folder / "numbers", {}
    ) as target:
        spark.range(9).write.parquet(target.path)
        raise InterruptedError
    assert output.read("numbers").count() == 2
    assert output.write("numbers", spark.range(3)).count() == 3


def test_partitions_can_be_read_individually(spark, output):
    written_df = output.write(
        "sets",
        spark.range(5).selectExpr("IF(id < 2, 'a', 'b') AS part", "id"),
        ["part"],
    )
    assert written_df.columns == ["part", "id"]
    assert_rows_equal(spark.read.parquet(f"{output.path('sets')}/part=a"), [(0,), (1,)])


def test_report_round_trip(output):
    rows = [{"name": "山 \n", "value": None}, {"name": "b", "value": 0.1}]
    output.report("summary", rows)
    assert output.read_report("summary") == rows
    with pytest.raises(FileNotFoundError):
        output.read_report("absent")
