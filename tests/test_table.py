"""Tests for partition overwrites, upserts and schema evolution in warehouse tables."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitchlake.limits import MAX_BROADCAST_BYTES
from pitchlake.sources.layout import PartitionLayout, format_partition_path
from pitchlake.sources.warehouse import Warehouse
from tests.builders import list_data_files, table, values, write_files

EXISTING_ROWS = [(None, "n", "old"), (1, None, "old"), (1, "a", "old"), (2, "b", "old")]


@pytest.fixture
def rows(spark):
    return lambda *records: table(
        spark, "competition_id int, id string, v string", records
    )


@pytest.fixture
def stored(warehouse, rows):
    """Return a table populated with ``EXISTING_ROWS``."""
    warehouse.table("t").replace_partitions(rows(*EXISTING_ROWS))
    return warehouse.table("t")


@pytest.fixture
def files(tmp_path):
    return lambda partition="": list_data_files(
        tmp_path / "warehouse" / "t" / partition
    )


@pytest.fixture(params=[MAX_BROADCAST_BYTES.default, 0], ids=["broadcast", "shuffle"])
def either_merge(request, configure):
    configure(MAX_BROADCAST_BYTES.setting, request.param)


def test_replace_partitions_leaves_other_partition_files_unchanged(stored, rows, files):
    other_partition_files = files("competition_id=2")
    for _ in range(2):
        stored.replace_partitions(rows((1, "c", "new")), [1])
    assert values(stored.read()) == [
        (None, "n", "old"),
        (1, "c", "new"),
        (2, "b", "old"),
    ]
    assert other_partition_files and files("competition_id=2") == other_partition_files


def test_empty_source_clears_target_partitions(stored, rows):
    stored.replace_partitions(rows(), [1, None])
    assert values(stored.read()) == [(2, "b", "old")]


def test_rows_outside_target_partitions_are_rejected_without_changing_table(
    stored, rows, files
):
    files_before = files()
    with pytest.raises(ValueError, match="outside the partitions"):
        stored.replace_partitions(
            rows((1, "c", "new"), (2, "d", "new")).repartition(2), [1]
        )
    assert files() == files_before


def test_task_failure_during_write_leaves_table_unchanged(stored, rows, files):
    files_before = files()
    failing_df = (
        rows((1, "a", "new"))
        .repartition(2)
        .withColumn("v", F.raise_error("lost").cast("string"))
    )
    with pytest.raises(PySparkException, match="lost"):
        stored.upsert(failing_df, ["id"])
    assert files() == files_before
    assert values(stored.read()) == EXISTING_ROWS


def test_reads_and_writes_recover_interrupted_swap_and_ignore_incomplete_staging(
    stored, rows, tmp_path
):
    # Simulate an application killed mid-swap: one partition is removed and its replacement is still staged.
    table_dir = tmp_path / "warehouse" / "t"
    for name, staged_df in {
        "whole": rows((2, "b", "swapped")),
        "half": rows((1, "a", "unfinished")),
    }.items():
        staged_df.write.parquet(
            str(table_dir / f".spark-staging-{name}"), partitionBy="competition_id"
        )
    (table_dir / ".spark-staging-half/_SUCCESS").unlink()
    (table_dir / "competition_id=2").rename(tmp_path / "taken_away")

    assert values(stored.read()) == [*EXISTING_ROWS[:3], (2, "b", "swapped")]
    assert values(stored.read([2])) == [(2, "b", "swapped")]
    stored.upsert(rows((2, "c", "new")), ["id"])
    stored.upsert(rows((3, "d", "new")), ["id"])
    assert values(stored.read()) == [
        *EXISTING_ROWS[:3],
        (2, "b", "swapped"),
        (2, "c", "new"),
        (3, "d", "new"),
    ]


def test_schema_evolution_adds_top_level_and_nested_fields_without_rewrite(
    spark, warehouse, files
):
    warehouse.table("t").replace_partitions(
        spark.sql("SELECT 1 competition_id, array(struct(1 a)) items, 'x' gone")
    )
    files_before = files("competition_id=1")
    evolved_df = spark.sql(
        "SELECT true flag, array(struct('new' b, 2 a)) items, 2 competition_id"
    )
    warehouse.table("t").replace_partitions(evolved_df)
    actual = values(
        warehouse.read("t"),
        "competition_id",
        "items[0].a",
        "items[0].b",
        "gone",
        "flag",
    )
    assert actual == [(1, 1, None, "x", None), (2, 2, "new", None, True)]
    assert files("competition_id=1") == files_before


def test_field_type_change_is_rejected(spark, stored):
    with pytest.raises(ValueError, match="another type in: v"):
        stored.replace_partitions(spark.sql("SELECT 3 competition_id, 'c' id, 7 v"))


@pytest.mark.usefixtures("either_merge")
def test_upsert_updates_and_inserts_with_null_safe_keys(stored, rows, files):
    other_partition_files = files("competition_id=2")
    stored.upsert(rows((1, "a", None), (3, "c", "new")), ["id"])
    for _ in range(2):
        stored.upsert(rows((1, None, "new")), ["id"])
    expected = [
        (None, "n", "old"),
        (1, None, "new"),
        (1, "a", None),
        (2, "b", "old"),
        (3, "c", "new"),
    ]
    assert values(stored.read()) == expected
    assert files("competition_id=2") == other_partition_files


@pytest.mark.usefixtures("either_merge")
def test_upsert_removes_moved_row_even_if_old_partition_becomes_empty(stored, rows):
    stored.upsert(rows((None, "b", "moved")), ["id"])
    assert values(stored.read().filter("competition_id IS DISTINCT FROM 1")) == [
        (None, "b", "moved"),
        EXISTING_ROWS[0],
    ]


def test_retrying_interrupted_partition_move_leaves_no_duplicates(stored, rows):
    moved_df = rows((3, "b", "moved"))
    stored.replace_partitions(moved_df)
    stored.upsert(moved_df, ["id"])
    assert values(stored.read().filter("id = 'b'")) == [(3, "b", "moved")]


@pytest.mark.usefixtures("either_merge")
def test_upsert_preserves_keep_columns_and_ignores_older_versions(spark, warehouse):
    for batch_index, version in enumerate([None, 5, 3, None]):
        source_df = table(
            spark,
            "competition_id int, version int, first int, last int",
            [(1, version, batch_index, batch_index)],
        )
        warehouse.table("t").upsert(
            source_df, ["competition_id"], keep=["first"], version=["version"]
        )
    assert values(warehouse.read("t")) == [(1, 5, 0, 1)]


def test_upsert_supports_key_mapping_and_new_source_columns(spark, stored):
    stored.upsert(
        spark.sql("SELECT 1 competition_id, 'a' uuid, 'new' v, 7 extra"), {"id": "uuid"}
    )
    assert values(stored.read().filter("competition_id = 1")) == [
        (1, None, "old", None),
        (1, "a", "new", 7),
    ]


@pytest.mark.parametrize("keys", ["id", {"id"}, [], None])
def test_upsert_keys_must_be_non_empty_list_or_mapping(warehouse, rows, keys):
    with pytest.raises(ValueError, match="list of columns or a map"):
        warehouse.table("t").upsert(rows(), keys)


def test_duplicate_source_keys_are_rejected_without_changing_table(stored, rows, files):
    files_before = files()
    with pytest.raises(ValueError, match="More than one row"):
        stored.upsert(rows((1, None, "x"), (2, None, "y")), ["id"])
    assert files() == files_before


def test_upsert_rewrites_only_affected_id_blocks(warehouse, rows, files):
    layout = PartitionLayout(["competition_id"], block_by="id", ids_per_block=10)
    warehouse.table("t", layout).upsert(
        rows((1, "3", "old"), (1, "14", "old"), (1, "odd", "old")), ["id"]
    )
    files_before = files()
    warehouse.table("t").upsert(rows((1, "14", "new")), ["id"])
    assert [name.rpartition("/")[0] for name in files_before - files()] == [
        "competition_id=1/id_block=1"
    ]
    assert values(warehouse.read("t")) == [
        (1, "14", "new"),
        (1, "3", "old"),
        (1, "odd", "old"),
    ]


def test_upsert_compacts_small_files(warehouse, rows, files):
    fragmented_table = warehouse.table("t")
    fragmented_table.replace_partitions(
        rows(*((1, str(row_id), "old") for row_id in range(40))).repartition(20, "id"),
        [1],
    )
    assert len(files()) > 10
    fragmented_table.upsert(rows((1, "0", "new")), ["id"])
    assert (len(files()), fragmented_table.read().count()) == (1, 40)


def test_replace_groups_deletes_stale_rows(warehouse, rows, files):
    grouped_table = warehouse.table(
        "t", PartitionLayout(block_by="id", ids_per_block=10)
    )
    grouped_table.replace_partitions(
        rows((1, "1", "x"), (1, "1", "y"), (1, "2", "x"), (1, "11", "x"))
    )
    group_keys_df = rows((1, "1", None), (1, "11", None)).select("id")
    assert grouped_table.read_groups(group_keys_df).count() == 3
    grouped_table.replace_groups(rows((1, "1", "z")), group_keys_df)
    assert values(grouped_table.read()) == [(1, "1", "z"), (1, "2", "x")]
    assert len(files("id_block=0")) == 1


def test_write_to_directory_with_unmanaged_files_is_rejected(warehouse, rows, tmp_path):
    write_files(tmp_path / "warehouse", {"t/competition_id=1/notes.txt": "mine"})
    with pytest.raises(FileExistsError):
        warehouse.table("t").replace_partitions(rows((1, "a", "new")))
    assert (tmp_path / "warehouse/t/competition_id=1/notes.txt").read_text() == "mine"


def test_table_names_and_partition_values_cannot_cause_path_traversal(warehouse, rows):
    with pytest.raises(ValueError, match="single word"):
        warehouse.table("../t")
    assert format_partition_path(["v"], ("../..",)) == "v=..%2F.."


def test_partition_values_support_special_characters(warehouse, rows):
    partition_values = [
        "2019/2020",
        "2019%2F2020",
        "a=b, {c} [d]*?",
        'it\'s \\ "so"',
        "007",
        " ",
        "../..",
    ]
    partitioned_table = warehouse.table("t", PartitionLayout(["v"]))
    partitioned_table.upsert(
        rows(*((1, str(n), value) for n, value in enumerate(partition_values))),
        ["id", "v"],
    )
    partitioned_table.upsert(
        rows(*((2, str(n), value) for n, value in enumerate(partition_values) if n)),
        ["id", "v"],
    )
    assert values(partitioned_table.read()) == [
        (2 if n else 1, str(n), value) for n, value in enumerate(partition_values)
    ]
    partitioned_table.upsert(rows((3, "0", partition_values[2])), ["id"])
    assert [
        values(partitioned_table.read([value]), "id") for value in partition_values[:3]
    ] == [[], [("1",)], [("0",), ("2",)]]


def test_upsert_evaluates_source_once(spark, stored, rows):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = rows((3, "b", "moved"), (1, "z", "new"))
    stored.upsert(source_df.mapInArrow(count_rows, source_df.schema), ["id"])
    assert rows_read.value == 2


def test_catalog_table_reflects_new_partitions_and_columns(spark, rows, tmp_path):
    catalog_table = Warehouse(
        spark, str(tmp_path / "club's data"), "widening_test"
    ).table("t")
    catalog_table.upsert(rows((1, "a", "old")), ["id"])
    catalog_table.upsert(rows((2, "b", "old")), ["id"])
    assert values(spark.table("widening_test.t"), "id") == [("a",), ("b",)]
    catalog_table.upsert(rows((None, "a", "new")).selectExpr("*", "7 AS extra"), ["id"])
    assert values(spark.table("widening_test.t"), "competition_id", "id", "extra") == [
        (None, "a", 7),
        (2, "b", None),
    ]


def test_catalog_name_conflict_is_rejected(spark, rows, tmp_path):
    first_warehouse, second_warehouse = (
        Warehouse(spark, str(tmp_path / name), "contested_test") for name in "ab"
    )
    first_warehouse.table("t").replace_partitions(rows((1, "a", "first")))
    with pytest.raises(ValueError, match="another table"):
        second_warehouse.table("t").replace_partitions(rows((1, "a", "second")))
    assert values(spark.table("contested_test.t"), "v") == [("first",)]
