"""Tests for CSV sources, CSV exports and quarantining of invalid records during ingestion."""

import csv
from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from shelfcast.plans import evaluation, explore, ingest, prepare
from shelfcast.sources.csv_files import read_sales_csv, read_table_csv
from shelfcast.sources.published import get_current_version, read_published
from tests import made_up
from tests.compare import rows


def test_reads_column_subset_from_multiple_files(spark, tmp_path):
    paths = [tmp_path / "a.csv", tmp_path / "b.csv"]
    for path, line in zip(
        paths, ["1,2014-01-02,3,4,NaN,", "2,2014-01-03,3,4,-1.5,True"]
    ):
        path.write_text(f"{made_up.SALES_HEADER}\n{line}\n")
    sales_df = read_sales_csv(
        spark, list(map(str, paths)), ["date", "unit_sales", "onpromotion"]
    )
    assert rows(sales_df) == [
        (date(2014, 1, 2), None, None),
        (date(2014, 1, 3), -1.5, True),
    ]


def test_jobs_read_csv_tables_with_header_aliases(spark, tmp_path):
    (tmp_path / "daily_sales.csv").write_text(
        "note, Stückzahlen ,Artikelnr.,Filialnr.,Datum,id\n"
        "x,2,10,1,2014-01-02,1\n,-1,10,1,2014-01-03,2\n",
        encoding="utf-8",
    )
    (tmp_path / "item_catalog.csv").write_text(
        'item_nbr,family,class\n10,"MILK, CHEESE",7\n'
    )
    assert rows(explore.promo_by_family(spark, str(tmp_path))) == [
        ("MILK, CHEESE", False, 2, 2, 1)
    ]
    with pytest.raises(FileNotFoundError, match="store_master.parquet"):
        prepare.enrich_sales(spark, str(tmp_path))


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,mixed,day,padded,code,no.value\n"
        "9007199254740993,1,2014-01-02, 7,1D,\n,2.5E3,,8,2F,\n"
    )
    typed_df = read_table_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in typed_df.dtypes] == ["bigint", "double", "date"] + [
        "string"
    ] * 3
    assert rows(typed_df)[1] == (
        9007199254740993,
        1.0,
        date(2014, 1, 2),
        " 7",
        "1D",
        None,
    )


def test_lookup_tables_round_trip_through_csv(spark, odd_dir, tmp_path):
    ingest.load_lookup_csvs(spark, odd_dir, output_dir=str(tmp_path))
    stores = [tuple(value or None for value in store) for store in made_up.STORES]
    assert rows(read_published(spark, f"{tmp_path}/tables/store_master")) == stores
    assert (
        rows(read_published(spark, f"{tmp_path}/tables/item_catalog")) == made_up.ITEMS
    )


def test_external_lookup_csvs_keep_source_columns(spark, empty_dir, tmp_path):
    for name in ingest.LOOKUP_TABLES:
        (tmp_path / f"{name}.csv").write_text(
            "day,quote\n2014-01-02,\n2014-01-03,93.5\n"
        )
    report_df = ingest.load_lookup_csvs(spark, empty_dir, csv_dir=str(tmp_path))
    assert rows(report_df.filter("table_name = 'oil_prices'").drop("table_name")) == [
        ("day", 1, "date", 2, 0, 2),
        ("quote", 2, "decimal", 2, 1, 1),
    ]


def test_ingest_accounts_for_every_line_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        sales_df = ingest.ingest_sales_csv(spark, odd_dir, output_dir=str(tmp_path))
    assert sales_df.count() == len(made_up.VALID_LINES)
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert rows(quarantine_df, "line", "reason") == sorted(
        made_up.INVALID_LINES.items()
    )
    raw_lines = made_up.make_edge_case_tables()["sales_csv_lines"]
    assert rows(quarantine_df, "delivery", "line_no", "line") == sorted(
        (str(file_id), *fields)
        for file_id, *fields in raw_lines
        if fields[1] in made_up.INVALID_LINES
    )
    expected_counts = {
        "good": len(made_up.VALID_LINES),
        "quarantined": len(made_up.INVALID_LINES),
        "skipped": len(made_up.SKIPPED_LINES),
    }
    assert (
        dict(rows(read_published(spark, f"{tmp_path}/line_counts"))) == expected_counts
    )


def test_ingest_accepts_crlf_line_endings(spark, empty_dir, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{made_up.SALES_HEADER}\r\n1,2014-01-02,3,4,-1,\r\n".encode()
    )
    (tmp_path / "b.csv").write_text("a line that is made up to be broken")
    output_dir = f"{tmp_path}/out"
    sales_df = ingest.ingest_sales_csv(
        spark, empty_dir, csv_dir=str(tmp_path), output_dir=output_dir
    )
    assert rows(sales_df) == [(1, date(2014, 1, 2), 3, 4, 0.0, False)]
    assert (
        read_published(spark, f"{output_dir}/quarantine")
        .first()
        .delivery.endswith("/b.csv")
    )


def test_rejected_sheets_and_bad_lines_are_quarantined(spark, odd_dir, tmp_path):
    valid_df = ingest.import_planner_sheets(spark, odd_dir, output_dir=str(tmp_path))
    assert rows(
        valid_df, "sheet_id", "line_no", "unit_sales", "onpromotion", "family"
    ) == [
        (1, 2, -2.0, True, "TEA "),
        (1, 4, None, False, None),
        (2, 2, None, False, "UNKNOWN"),
        (2, 3, 1.5, False, "UNKNOWN"),
        (2, 4, 1.5, False, "UNKNOWN"),
    ]
    quarantine_df = read_published(spark, f"{tmp_path}/quarantine")
    assert rows(quarantine_df, "sheet_id", "line_no", "reason") == [
        (1, 5, "bad onpromotion"),
        (2, 5, "wrong number of fields"),
        (3, None, "family named twice"),
        (4, None, "no unit_sales"),
        (5, None, "no date"),
        (7, None, "no date"),
        (8, None, "no text"),
    ]


def test_export_keeps_series_contiguous_and_overwrites_on_rerun(
    spark, odd_dir, tmp_path
):
    evaluation.export_forecast_windows(spark, odd_dir, output_dir=str(tmp_path))
    evaluation.export_forecast_windows(
        spark, odd_dir, output_dir=str(tmp_path), horizon=3, show_actuals=False
    )
    series_keys = []
    for file in Path(get_current_version(spark, f"{tmp_path}/forecast_csv")).glob(
        "*.csv"
    ):
        header, *lines = csv.reader(file.read_text(encoding="utf-8").splitlines())
        assert header == ["run_id", "store_nbr", "item_nbr", "date", "y_pred"]
        for key, window in groupby(lines, lambda line: tuple(line[:3])):
            dates = [line[3] for line in window]
            assert dates == sorted(dates) and len(dates) == 3
            series_keys.append(key)
    assert len(series_keys) == len(set(series_keys)) == 10
