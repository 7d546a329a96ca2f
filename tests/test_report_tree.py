"""Tests for writing report trees with many small partitions."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyframe.session import preferring
from tallyframe.sources import filesystem
from tallyframe.sources.report_tree import publish_tree
from tallyframe.sources.small_folders import write_folders
from tests.builders import list_data_files, values


def make_jurisdictions_df(spark, total_expr="nullif(id, 7)"):
    level_expr = "CASE WHEN id = 0 THEN 'nation' WHEN id <= 20 THEN 'state' ELSE 'county' END AS level"
    return spark.range(400).selectExpr(
        level_expr,
        "if(id > 0, 'é/' || id % 20, NULL) AS state",
        f"{total_expr} AS total",
    )


def list_partition_paths(root):
    return sorted(file.parent.relative_to(root) for file in list_data_files(root))


def test_mounted_write_creates_one_file_per_state_and_matches_unmounted_write(
    spark, tmp_path, monkeypatch
):
    df = make_jurisdictions_df(spark)
    mounted_dir = tmp_path / "a b%20"
    unmounted_dir = tmp_path / "other"
    with preferring(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert values(publish_tree(df, str(mounted_dir), "tree")) == values(df)
    county_files = list(mounted_dir.glob("tree/level=county/*/*"))
    assert [
        len(set(pq.ParquetFile(file).read()["state"].to_pylist()))
        for file in county_files
    ] == [1] * 20
    assert (mounted_dir / "tree" / "_SUCCESS").exists()

    monkeypatch.setattr(filesystem, "mounted_path", lambda spark, path: None)
    assert values(publish_tree(df, str(unmounted_dir), "tree")) == values(df)
    assert list_partition_paths(mounted_dir) == list_partition_paths(unmounted_dir)


def test_failed_run_preserves_previous_output_and_empty_run_overwrites_it(
    spark, tmp_path
):
    previous_df = publish_tree(make_jurisdictions_df(spark), str(tmp_path), "tree")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        publish_tree(
            make_jurisdictions_df(spark, "1 div (id - 399)"), str(tmp_path), "tree"
        )
    assert values(previous_df) == values(make_jurisdictions_df(spark))
    assert publish_tree(
        make_jurisdictions_df(spark).limit(0), str(tmp_path), "tree"
    ).isEmpty()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_data_sets", "tree"]


def test_non_contiguous_partition_rows_raise_instead_of_losing_data(spark, tmp_path):
    with pytest.raises(PySparkException, match="do not come together"):
        write_folders(
            spark.range(0, 3, 1, 1).selectExpr("id", "string(id % 2) AS key"),
            str(tmp_path),
            ["key"],
        )


def test_large_partition_is_written_in_multiple_row_groups(spark, tmp_path):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id", "repeat('x', 1000) AS name", "'a' AS key"
    )
    write_folders(df, str(tmp_path), ["key"])
    (parquet_file,) = map(pq.ParquetFile, list_data_files(tmp_path))
    assert parquet_file.num_row_groups > 1
    assert parquet_file.read()["id"].to_pylist() == list(range(30_000))
