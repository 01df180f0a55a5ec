from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from sendscope import Warehouse, build_cube
from sendscope.operators.cube import CUBE_VIEW, register_cube_view
from sendscope.sources import monthly
from sendscope.sources.schemas import LEADS, SENDS, SchemaError
from sendscope.sources.scratch import ScratchDir, get_checkpoint_root
from sendscope.sources.versions import (
    UNDATED_LABEL,
    DatasetBundle,
    VersionedTable,
    partition_by_week,
)
from sendscope.sources.warehouse import read_table
from tests.builders import account, lead, send, week, write_table
from tests.support import assert_same_rows, collect_rows, stopping_before_commit


def test_extra_columns_pass_through_and_can_become_dimensions(spark, make, tmp_path):
    path = str(tmp_path / "sends")
    make.sends(send()).drop("copy_variant").withColumn(
        "region", lit("north")
    ).write.parquet(path)
    sends = read_table(spark, SENDS, path, verify=True)
    assert collect_rows(sends, "copy_variant", "region") == [(None, "north")]
    cube = build_cube(
        sends, make.leads(lead()), make.senders(account()), extra_dimensions=["region"]
    )
    assert collect_rows(cube, "region", "sends") == [("north", 1)]


def test_schema_error_reports_every_mismatch(spark, make, tmp_path):
    path = str(tmp_path / "sends")
    make.sends(send()).drop("is_warmup").withColumn(
        "send_date", lit("May")
    ).write.parquet(path)
    with pytest.raises(
        SchemaError, match="send_date is string, not date.*is_warmup is missing"
    ):
        read_table(spark, SENDS, path, verify=True)


def test_warehouse_snapshot_ignores_files_added_later(spark, tmp_path):
    write_table(tmp_path / f"{LEADS}.parquet" / "first.parquet", LEADS, [lead("a")])
    warehouse = Warehouse(spark, tmp_path)
    old_fingerprint = warehouse.fingerprint(LEADS)
    assert (
        warehouse.leads.count() == 1 and warehouse.fingerprint(LEADS) == old_fingerprint
    )
    write_table(tmp_path / f"{LEADS}.parquet" / "second.parquet", LEADS, [lead("b")])
    assert warehouse.leads.count() == 1
    new_warehouse = Warehouse(spark, tmp_path)
    assert (
        new_warehouse.leads.count() == 2
        and new_warehouse.fingerprint(LEADS) != old_fingerprint
    )


def test_refreshed_cube_view_includes_new_source_files(spark, make, tmp_path):
    write_table(tmp_path / "first.parquet", SENDS, [send()])
    register_cube_view(
        build_cube(read_table(spark, SENDS, str(tmp_path)), *make.star()[1:])
    )
    write_table(tmp_path / "second.parquet", SENDS, [send()])
    spark.sql(f"REFRESH TABLE {CUBE_VIEW}")
    assert collect_rows(spark.table(CUBE_VIEW), "sends") == [(2,)]


def test_versioned_table_takes_precedence_over_plain_parquet(spark, make, tmp_path):
    write_table(tmp_path / f"{LEADS}.parquet", LEADS, [lead("plain")])
    VersionedTable(spark, tmp_path / LEADS).overwrite(make.leads(lead("published")))
    assert collect_rows(Warehouse(spark, tmp_path).leads, "lead_id") == [("published",)]


@pytest.fixture
def weekly_table(spark, make, tmp_path):
    sends = make.sends(
        send("a"), send("b", send_date=week(1)), send("c", send_date=None)
    )
    return VersionedTable(spark, tmp_path).overwrite(
        sends, partition_by_week("send_date")
    )


def test_replace_partitions_preserves_other_partitions_and_old_snapshots(
    make, weekly_table
):
    snapshot_df = weekly_table.read()
    replaced = {week(1).isoformat(), UNDATED_LABEL}
    weekly_table.replace_partitions(make.sends(send("d", send_date=None)), replaced)
    assert_same_rows(weekly_table.read().select("send_id"), [("a",), ("d",)])
    assert weekly_table.partitions() == [week(0).isoformat(), UNDATED_LABEL]
    assert weekly_table.changed_since(1) == replaced
    assert snapshot_df.count() == 3
    assert weekly_table.unused_folders(keep=2) == []
    assert {
        path.rpartition("=")[2] for path in weekly_table.unused_folders(keep=1)
    } == replaced


def test_rows_outside_replaced_partitions_are_rejected(make, weekly_table):
    with pytest.raises(ValueError, match="outside"):
        weekly_table.replace_partitions(make.sends(send("d")), [UNDATED_LABEL])
    assert weekly_table.read().count() == 3


def test_commit_fails_on_concurrent_write_conflict(spark, make, weekly_table):
    stale_draft = weekly_table.draft(make.sends(send("slower")))
    VersionedTable(spark, weekly_table.root).overwrite(make.sends(send("faster")))
    with pytest.raises(FileExistsError):
        weekly_table.commit(stale_draft)
    assert collect_rows(weekly_table.read(), "send_id") == [("faster",)]


def test_bundle_publish_is_atomic(spark, tmp_path):
    bundle = DatasetBundle(spark, tmp_path / "bundle")
    with pytest.raises(FileNotFoundError):
        bundle.names()
    bundle.publish({"old": spark.range(1)}, {"edition": 1})
    with stopping_before_commit("bundle"):
        bundle.publish({"old": spark.range(2), "new": spark.range(2)})
    assert (bundle.names(), bundle.notes()) == (["old"], {"edition": 1})
    assert bundle.read("old").count() == 1
    assert bundle.publish({"new": spark.range(0)}).names() == ["new"]


def test_csv_export_preserves_quotes_and_whitespace(spark, make, tmp_path):
    texts = make.of("text string", [('say "hi", twice',), ("padded ",)])
    DatasetBundle(spark, tmp_path / "bundle").publish({"texts": texts}).export_csv(
        tmp_path / "csv"
    )
    assert_same_rows(
        spark.read.csv(str(tmp_path / "csv" / "texts"), header=True, escape='"'), texts
    )


def test_scratch_dir_uses_checkpoint_root_and_deletes_only_its_own_files(spark):
    with ScratchDir(spark) as outer_scratch:
        outer_df = outer_scratch.materialize(spark.range(2))
        with ScratchDir(spark) as inner_scratch:
            file = Path(
                urlparse(inner_scratch.materialize(spark.range(3)).inputFiles()[0]).path
            )
            assert file.is_relative_to(urlparse(get_checkpoint_root(spark)).path)
        assert not file.exists() and outer_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_checkpoint_root(session) == "hdfs:///shared"


def test_monthly_copy_matches_source_and_date_range_prunes_partitions(
    spark, awkward_dir, tmp_path
):
    sends = Warehouse(spark, awkward_dir).sends
    monthly.write_sends_by_month(sends, tmp_path)
    assert_same_rows(monthly.write_sends_by_month(sends, tmp_path).read(), sends)
    start, end = date(2025, 3, 31), date(2025, 4, 1)
    sends_in_range = monthly.read_sends_between(spark, tmp_path, start, end)
    assert_same_rows(sends_in_range, sends.filter(col("send_date").between(start, end)))
    scanned_partitions = {
        Path(file).parents[1].name for file in sends_in_range.inputFiles()
    }
    assert scanned_partitions == {"send_month=2025-03", "send_month=2025-04"}
