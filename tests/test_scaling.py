"""Tests for query plan and file layout properties that only matter at scale."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from meterhouse.catalog import queries as catalog
from meterhouse.lifecycle.loads import append_valid_batches
from meterhouse.lifecycle.versions import aggregate_by_version
from meterhouse.operators.joins import lookup_join
from meterhouse.operators.matching import find_candidate_matches
from meterhouse.operators.rewrite import delete_keys
from meterhouse.plans.marts import write_facts
from meterhouse.plans.models import BY_PICKUP_MONTH, trip_facts
from meterhouse.plans.queries import int_trips_enriched, trips_by_zone_version
from meterhouse.reports.queries import (
    approx_hourly_demand,
    hourly_kpis,
)
from meterhouse.sources.locations import Location, OwnedLocation
from meterhouse.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    LoopState,
    materialize,
    get_checkpoint_dir,
    create_scratch_dir,
)
from meterhouse.sources.warehouse import Warehouse
from tests.builders import list_parquet_files, live_files, make_trip, trips, values


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_hourly_report_prunes_columns_and_pushes_down_filters(spark, datasets, plan_of):
    plan = plan_of(hourly_kpis(spark, datasets["sample"]))
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 5
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "LessThanOrEqual(fare_amount,500.0)" in pushed_filters
        and "GreaterThanOrEqual(tpep_pickup_datetime" in pushed_filters
    )


def test_trip_models_do_not_shuffle(spark, datasets, plan_of):
    assert "Exchange" not in plan_of(int_trips_enriched(spark, datasets["sample"]))


@pytest.mark.parametrize(
    "query", [catalog.version_files, catalog.table_history, trips_by_zone_version]
)
def test_range_lookups_avoid_cartesian_joins_and_python_udfs(
    spark, datasets, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, datasets["odd"]))
    )


def test_skew_join_optimization_applies_to_aggregated_lookup(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 50_000, numPartitions=8).withColumn(
        "key", expr("if(id < 1000, id, 0)")
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(("key_count", "is_broadcast"), [(1, True), (2, False)])
def test_keys_are_broadcast_only_within_threshold(
    monkeypatch, cramped_spark, key_count, is_broadcast
):
    monkeypatch.setattr(F, "broadcast", Mock(wraps=broadcast))
    table = Warehouse.temporary(cramped_spark).raw.replace(cramped_spark.range(3))
    delete_keys(table, cramped_spark.range(key_count))
    assert table.read().count() == 3 - key_count
    assert broadcast.called == is_broadcast


def test_late_rows_are_matched_without_shuffling_target_partition(
    spark, table, plan_of
):
    existing_trips = [
        make_trip(medallion_id=medallion_id, extra=-0.0) for medallion_id in range(50)
    ] + [make_trip("2025-02-15 10:00")]
    table.replace(trips(spark, *existing_trips), BY_PICKUP_MONTH)
    late_df = trips(spark, make_trip(medallion_id=7, extra=0.0)).withColumn(
        "medallion_id", col("medallion_id").cast("int")
    )
    matches_df = find_candidate_matches(
        table,
        late_df,
        late_df.columns,
        BY_PICKUP_MONTH,
        BY_PICKUP_MONTH.row_counts(late_df),
    )
    assert values(matches_df, "medallion_id") == [7]
    assert len(matches_df.inputFiles()) == 1 and "SortMergeJoin" not in plan_of(
        matches_df
    )


def test_out_of_month_trips_are_written_to_one_file_per_month_in_single_scan(
    spark, table
):
    delivered_df = trips(
        spark,
        *[make_trip()] * 8,
        *[make_trip("2024-06-01 10:00", load_month="2025-01")] * 8,
    ).repartition(4)
    delivered_df = materialize(delivered_df)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    files = live_files(
        write_facts(table, delivered_df.mapInArrow(count_rows, delivered_df.schema))
    )
    partition_values = [path.parent.name.rpartition("=")[2] for path in files]
    assert sorted(partition_values) == [
        "2024-06-01",
        *["2025-01-01"] * delivered_df.rdd.getNumPartitions(),
    ]
    assert rows_read.value == 16 and list_parquet_files(table.location) == files


def test_multi_version_reads_use_single_scan_without_row_explosion(
    spark, table, plan_of
):
    df = spark.range(0, 1000, numPartitions=1).withColumn("batch_no", expr("id div 10"))
    append_valid_batches(table.create(df.drop("batch_no").schema), df, "batch_no")
    totals_df = aggregate_by_version(table, [count("*").alias("rows")])
    appended_df = table.read_appended(after=0)
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan parquet|HashAggregate|Generate)",
        plan_of(totals_df),
        re.MULTILINE,
    )
    assert (
        plan_nodes[:4] == ["Scan parquet", "HashAggregate", "HashAggregate", "Generate"]
        and plan_nodes.count(plan_nodes[0]) == 1
    )
    assert plan_of(appended_df).count(") Scan parquet") == 1
    assert values(totals_df, "rows") == list(range(10, 1001, 10))
    assert appended_df.filter("version_no = id div 10 + 1").count() == 1000


def test_sampling_does_not_block_filter_pushdown(spark, datasets, plan_of):
    assert "LessThanOrEqual(fare_amount,500.0)" in plan_of(
        approx_hourly_demand(spark, datasets["sample"])
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, "")
    assert configured_dir.rstrip("/") in str(get_checkpoint_dir(spark))
    assert all(
        get_checkpoint_dir(spark).name in path
        for path in materialize(spark.range(1)).inputFiles()
    )


def test_checkpoint_dir_must_be_configured_on_cluster():
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(Mock(**mock_config, **{"sparkContext.master": "yarn"}))


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with create_scratch_dir(spark) as scratch_dir:
        scratch_dir.create_file("note", "")
    assert not scratch_dir.exists()


def test_loop_state_retains_only_latest_checkpoint(spark):
    state = LoopState()
    first_df = state.replace(spark.range(1, 2, numPartitions=1))
    second_df = state.replace(first_df.selectExpr("id + 1 AS id"))
    assert (
        values(second_df, "id") == [2]
        and not Location(spark, first_df.inputFiles()[0]).exists()
    )


def test_owned_location_rejects_existing_path(folder):
    folder.make_folder()
    with pytest.raises(FileExistsError):
        OwnedLocation(folder)
