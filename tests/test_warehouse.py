from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, floor, input_file_name, lit

from tallyhouse.session import run_concurrently
from tallyhouse.sources import files
from tallyhouse.sources.merge_table import MergeTable
from tallyhouse.sources.warehouse import (
    JSON_LINES,
    ResumableWarehouse,
    ScratchWarehouse,
    StorageSpec,
    query_warehouse,
    compute_run_key,
)
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import (
    SimulatedCrash,
    create_warehouse,
    reopen_warehouse,
    stopping_at,
)


def test_replace_overwrites_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(5))
    warehouse.replace("numbers", spark.range(7, 9))
    assert_same_rows(
        spark.sql(f"SELECT * FROM {warehouse.namespace}.numbers"), [(7,), (8,)]
    )


def test_create_warehouse_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(ValueError, match="neither empty"):
        create_warehouse(spark, str(tmp_path))


def test_create_fails_if_table_or_its_files_exist(spark, warehouse):
    warehouse.create("numbers", spark.range(2))
    for target_warehouse in (warehouse, reopen_warehouse(warehouse)):
        with pytest.raises(AnalysisException):
            target_warehouse.create("numbers", spark.range(9))
    assert warehouse.read("numbers").count() == 2


def test_replace_partitions_overwrites_only_target_even_with_empty_input(
    spark, warehouse
):
    storage = StorageSpec(partition_by=("part",))
    df = spark.createDataFrame([("it's", 1), ("b", 2), ("c", 3)], "part string, n int")
    warehouse.replace("parts", df, storage)
    initial_version = warehouse.version("parts")
    warehouse.replace_partitions("parts", df.withColumn("n", lit(9)), [{"part": "b"}])
    result_df = reopen_warehouse(warehouse).replace_partitions(
        "parts", df.limit(0), [{"part": "it's"}]
    )
    assert_same_rows(result_df, [(9, "b"), (3, "c")])
    assert warehouse.version("parts") != initial_version


def test_read_fails_after_incomplete_partition_overwrite(spark, warehouse):
    df = spark.range(2).withColumn("part", col("id").cast("string"))
    warehouse.replace("parts", df, StorageSpec(partition_by=("part",)))
    with pytest.raises(AnalysisException):
        warehouse.replace_partitions(
            "parts", df.limit(0), [{"part": "0"}, {"no such": "1"}]
        )
    with pytest.raises(AnalysisException, match="no finished table"):
        reopen_warehouse(warehouse).read("parts")
    recovered_df = warehouse.replace_partitions("parts", df.limit(0), [{"part": "0"}])
    assert to_tuples(recovered_df) == [(1, "1")]


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="on purpose"):
        warehouse.replace(
            "numbers", spark.range(9).filter("isnull(raise_error('on purpose'))")
        )
    assert (
        warehouse.read("numbers").count()
        == reopen_warehouse(warehouse).read("numbers").count()
        == 3
    )
    assert warehouse.replace("numbers", warehouse.read("numbers").limit(2)).count() == 2
    assert len(warehouse.superseded_folders("numbers")) == 2


def test_new_session_queries_tables_and_views_by_location(spark, warehouse):
    df = spark.range(4).selectExpr(
        "id", "struct(date'2024-01-05' AS day) AS it", "'07' AS p"
    )
    warehouse.replace("numbers", df, StorageSpec("json", partition_by=("p",)))
    warehouse.define_view(
        "even", f"SELECT id FROM {warehouse.name('numbers')} WHERE id % 2 = 0"
    )
    max_id_query = f"SELECT max(id) AS id FROM {warehouse.name('even')}"
    warehouse.annex("model").define_view("top", max_id_query)
    for namespace in warehouse.namespace, f"{warehouse.namespace}_model":
        spark.sql(f"DROP DATABASE {namespace} CASCADE")

    result_df = query_warehouse(spark, warehouse.location, "SELECT * FROM Numbers;")
    assert result_df.dtypes == df.dtypes
    assert_same_rows(result_df, df)
    ordered_query = (
        "WITH it AS (FROM even) SELECT id FROM it ORDER BY id DESC -- a remark"
    )
    assert to_tuples(query_warehouse(spark, warehouse.location, ordered_query)) == [
        (2,),
        (0,),
    ]
    reopened_warehouse = reopen_warehouse(warehouse)
    assert to_tuples(
        reopened_warehouse.sql(f"FROM {reopened_warehouse.namespace}_model.top")
    ) == [(2,)]
    for invalid_query in (
        "FROM absent",
        "DROP TABLE numbers",
        "INSERT INTO numbers FROM numbers",
    ):
        with pytest.raises(AnalysisException):
            reopened_warehouse.sql(invalid_query)


def test_register_supports_json_lines_with_nested_schema(warehouse, tmp_path):
    (tmp_path / "ads.json").write_text(
        '{"id": "a", "totals": {"clicks": 3}}\n{"id": "b"}\n'
    )
    schema = "id STRING, totals STRUCT<clicks: BIGINT>"
    ads_df = warehouse.register(
        "ads", schema, JSON_LINES, path=str(tmp_path / "ads.json")
    )
    assert to_tuples(ads_df.select("id", "totals.clicks")) == [("a", 3), ("b", None)]


def test_register_does_not_drop_managed_table(spark, warehouse, tmp_path):
    spark.range(3).write.saveAsTable(warehouse.name("precious"))
    with pytest.raises(ValueError):
        warehouse.register("precious", "id BIGINT", path=str(tmp_path))
    assert spark.table(warehouse.name("precious")).count() == 3


def test_completed_table_is_reused_only_for_same_run_key(spark, warehouse):
    ResumableWarehouse(warehouse, "monday").replace("numbers", spark.range(2))
    resumed_warehouse = ResumableWarehouse(reopen_warehouse(warehouse), "monday")
    assert (
        resumed_warehouse.replace(
            "numbers", lambda: pytest.fail("was built again")
        ).count()
        == 2
    )
    assert (
        ResumableWarehouse(warehouse, "tuesday")
        .replace("numbers", spark.range(3))
        .count()
        == 3
    )


def test_table_reuse_depends_on_run_key_of_last_successful_write(spark, warehouse):
    ResumableWarehouse(warehouse, "monday").replace("numbers", spark.range(2))
    with stopping_at("numbers"):
        ResumableWarehouse(warehouse, "tuesday").replace("numbers", spark.range(3))
    assert (
        ResumableWarehouse(warehouse, "monday")
        .replace("numbers", spark.range(4))
        .count()
        == 2
    )
    warehouse.replace("numbers", spark.range(3))
    assert (
        ResumableWarehouse(warehouse, "monday")
        .replace("numbers", spark.range(4))
        .count()
        == 4
    )


def test_run_key_depends_on_input_files_and_parameters(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.csv").write_text("1")
    initial_key = compute_run_key(spark, [str(tmp_path)], "x")
    assert (
        initial_key
        == compute_run_key(spark, [str(tmp_path)], "x")
        != compute_run_key(spark, [str(tmp_path)], "y")
    )
    (tmp_path / "deep" / "a.csv").write_text("12")
    assert initial_key != compute_run_key(spark, [str(tmp_path)], "x")


def test_truncated_checkpoint_falls_back_to_previous_version(spark, tmp_path):
    checkpoint = files.JobCheckpoint(spark, str(tmp_path / "note"))
    assert checkpoint.read() == {}
    checkpoint.write({"step": 1})
    files.write_bytes(spark, str(tmp_path / "note.0"), b'[2, {"st')
    assert checkpoint.read() == {"step": 1}
    checkpoint.write({"step": 2})
    checkpoint.write({"step": 3})
    assert checkpoint.read() == {"step": 3}


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = files.create_scratch_folder(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(files.qualify_path(spark, checkpoint_dir) + "/")


def test_discarding_scratch_warehouse_preserves_external_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    scratch = ScratchWarehouse(spark, "test")
    scratch.replace(
        "copy", scratch.register("input", "id BIGINT", path=str(tmp_path / "input"))
    )
    scratch.discard()
    assert not spark.catalog.databaseExists(scratch.namespace)
    assert spark.read.parquet(str(tmp_path / "input")).count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(mock_spark, "test")


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def create_partitioned_table(warehouse):
    return MergeTable(warehouse, "numbers", "id BIGINT", floor(col("id") / 10))


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    def get_first_partition_files():
        return set(
            to_tuples(
                create_partitioned_table(warehouse)
                .read(["0"])
                .select(input_file_name())
            )
        )

    create_partitioned_table(warehouse).commit(spark.range(8, 12))
    initial_files = get_first_partition_files()
    for new_id in (15, 16, 17):
        table = create_partitioned_table(warehouse)
        new_df = spark.range(new_id, new_id + 1)
        table.commit(table.read(table.partitions_of(new_df)).union(new_df))
    result_df = create_partitioned_table(reopen_warehouse(warehouse)).publish()
    assert_same_rows(result_df, [(row_id,) for row_id in (8, 9, 10, 11, 15, 16, 17)])
    assert get_first_partition_files() == initial_files


def test_uncommitted_merge_is_not_visible(spark, warehouse):
    table = create_partitioned_table(warehouse)
    table.commit(spark.range(2), "first")
    crash_patch = mock.patch.object(
        files.JobCheckpoint, "write", side_effect=SimulatedCrash
    )
    with crash_patch, pytest.raises(SimulatedCrash):
        table.commit(spark.range(30), "second")
    reopened_table = create_partitioned_table(reopen_warehouse(warehouse))
    assert_same_rows(reopened_table.publish(), [(0,), (1,)])
    assert reopened_table.has_merged("first") and not reopened_table.has_merged(
        "second"
    )
