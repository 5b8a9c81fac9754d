"""Tests for batch job outputs, including interrupted runs and reruns."""

from datetime import date

import pytest
from shelfcast.plans import prepare, prepare_sql, quality, stages, updates
from shelfcast.plans.stages_sql import RUN_ALL_STAGES
from shelfcast.plans.updates_sql import MERGE_SALES_UPDATES
from shelfcast.sources.published import read_published
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.snapshots import read_snapshot
from shelfcast.sources.tables import table_path
from tests import made_up
from tests.compare import assert_same_rows, rows, run_sql


def list_versions(directory):
    return sorted(entry.name for entry in directory.iterdir())


def test_sampled_snapshot_replaces_previous_and_can_be_filtered_to_quarter(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)
    prepare.prepare_region_snapshot(
        spark, odd_dir, output_dir=output_dir, state="maravel", sample_size=None
    )
    snapshot_df = prepare.prepare_region_snapshot(
        spark, odd_dir, output_dir=output_dir, sample_size=300
    )
    reference_sql = prepare_sql.PREPARE_REGION_SNAPSHOT.replace("300000", "300")
    assert_same_rows(
        read_snapshot(spark, f"{output_dir}/snapshot"), run_sql(odd_dir, reference_sql)
    )
    assert rows(
        read_published(spark, f"{output_dir}/stores"), "store_nbr", "cluster"
    ) == [
        (1, 1),
        (2, None),
    ]
    family_counts = dict(rows(read_published(spark, f"{output_dir}/families")))
    assert (
        len(family_counts) == 3 and sum(family_counts.values()) == snapshot_df.count()
    )
    quarter_df = prepare.cut_quarter_snapshot(
        spark, odd_dir, snapshot_dir=f"{output_dir}/snapshot"
    )
    assert_same_rows(
        quarter_df,
        snapshot_df.filter("date BETWEEN '2014-01-01' AND '2014-03-31'").drop("id"),
    )


def test_published_summaries_reconcile_with_quality_report(spark, odd_dir, tmp_path):
    report = quality.snapshot_quality_report(
        spark, odd_dir, output_dir=str(tmp_path)
    ).first()
    outputs = {
        entry.name: read_published(spark, str(entry)) for entry in tmp_path.iterdir()
    }
    assert dict(rows(outputs.pop("null_counts")))["unit_sales"] == report.null_units
    sparsest_df = outputs.pop("sparsest_series")
    assert set(rows(sparsest_df, "item_nbr", "n_days")) == {
        (report.sparsest_item, report.days_min)
    }
    totals = [
        sum(row.n_rows for row in summary.collect()) for summary in outputs.values()
    ]
    assert totals == [report.n_rows] * 5


def test_findings_list_violated_rules_for_each_invalid_row(spark, tmp_path):
    jan_1, jan_2 = date(2014, 1, 1), date(2014, 1, 2)
    sales = [(1, jan_2, 1, 10, 1.0, True)] * 2 + [
        (2, jan_2, 1, 10, -1.0, True),
        (3, jan_1, 1, 10, None, None),
        (4, jan_1, 99, 99, 1.0, False),
        (5, jan_1, 1, 11, 1.0, False),
    ]
    lookups = {"store_master": made_up.STORES, "item_catalog": made_up.ITEMS}
    data_dir = made_up.write_tables(
        tmp_path / "data", {"daily_sales": sales, **lookups}
    )
    quality.validate_sales(spark, data_dir, output_dir=str(tmp_path))
    assert rows(
        read_published(spark, f"{tmp_path}/findings"), "id", "copies", "rules"
    ) == [
        (1, 2, ["repeated_row"]),
        (2, 1, ["negative_units", "repeated_day"]),
        (3, 1, ["null_units", "null_promotion", "late_row"]),
        (4, 1, ["unknown_store", "unknown_item"]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_interrupted_merge_can_be_rerun_with_different_batch_count(
    spark, odd_dir, tmp_path, stopped_at
):
    output_dir = str(tmp_path)
    with stopped_at("changes-1"):
        updates.merge_sales_updates(spark, odd_dir, output_dir=output_dir)
    updates.merge_sales_updates(spark, odd_dir, output_dir=output_dir, n_batches=2)
    replayed_df = updates.merge_sales_updates(
        spark, odd_dir, output_dir=output_dir, n_batches=1
    )
    assert_same_rows(replayed_df, run_sql(odd_dir, MERGE_SALES_UPDATES))
    assert list_versions(tmp_path / "day_rows")[-1] == "changes-2"
    assert all("/base-3/" in file for file in replayed_df.inputFiles())


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job", [prepare.cut_quarter_snapshot, prepare.prepare_region_snapshot]
)
def test_snapshot_writes_one_file_per_month_partition(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, output_dir=str(tmp_path))
    months = [file.parent.name for file in tmp_path.glob("snapshot/*/*/*.parquet")]
    assert len(months) == len(set(months)) == 8


def test_invalid_schema_is_rejected_before_any_write(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path / "data", {})
    made_up.write_table(table_path(data_dir, "item_catalog"), "oil_prices", [])
    with pytest.raises(SchemaError, match="item_catalog: item_nbr"):
        stages.run_all_stages(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
