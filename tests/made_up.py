"""Small input tables for tests. All rows, including the malformed ones, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfcast.sources.tables import table_path

Tables = dict[str, list[tuple]]

LONG = pa.int64()
INT = pa.int32()
REAL = pa.float64()
TEXT = pa.string()
FLAG = pa.bool_()
DAY = pa.date32()
MOMENT = pa.timestamp("us", tz="UTC")
SALES_FIELDS = {
    "date": DAY,
    "store_nbr": LONG,
    "item_nbr": LONG,
    "unit_sales": REAL,
    "onpromotion": FLAG,
}

TABLE_COLUMNS = {
    "daily_sales": {"id": LONG, **SALES_FIELDS},
    "sales_updates": {
        "update_id": LONG,
        "changed_at": MOMENT,
        **SALES_FIELDS,
        "voided": FLAG,
    },
    "sales_csv_lines": {"file_id": LONG, "line_no": LONG, "line": TEXT},
    "planner_sheets": {"sheet_id": LONG, "csv_text": TEXT},
    "item_catalog": {"item_nbr": LONG, "family": TEXT, "class": INT, "perishable": INT},
    "store_master": {
        "store_nbr": LONG,
        "city": TEXT,
        "state": TEXT,
        "type": TEXT,
        "cluster": INT,
    },
    "forecast_log": {
        "run_id": TEXT,
        "store_nbr": LONG,
        "item_nbr": LONG,
        "date": DAY,
        "y_pred": REAL,
    },
    "oil_prices": {"date": DAY, "price": REAL},
    "holiday_calendar": {
        "date": DAY,
        "reach": TEXT,
        "place": TEXT,
        "title": TEXT,
        "moved": FLAG,
    },
    "store_traffic": {"store_nbr": LONG, "week_start": DAY, "receipts": LONG},
    "model_runs": {
        "run_id": TEXT,
        "experiment": TEXT,
        "run_name": TEXT,
        "status": TEXT,
        "started_at": MOMENT,
        "params": pa.list_(pa.struct({"name": TEXT, "setting": TEXT})),
        "metrics": pa.list_(pa.struct({"name": TEXT, "amount": REAL})),
        "feature_cols": pa.list_(TEXT),
        "note": TEXT,
    },
}

LARGE_ITEM_NBR = 2**40 + 7
SALES_HEADER = "id,date,store_nbr,item_nbr,unit_sales,onpromotion"

VALID_LINES = (
    "1,2014-01-31,1,10,2.5,True",
    "1,2014-01-31,1,10,2.5,True",
    '"2","2016-02-29","1","10","-3","FALSE"',
    '3,2014-02-01,1,10,"",""',
    f"9223372036854775807,2014-02-01,-1,{LARGE_ITEM_NBR},NaN,",
)
SKIPPED_LINES = (SALES_HEADER, "", None, SALES_HEADER)
INVALID_LINES = {
    "4,2014-02-30,1,10,1,true": "bad date",
    "4,2014-2-3,1,10,1,true": "bad date",
    "4,03.02.2014,1,10,1,true": "bad date",
    "9223372036854775808,2014-02-03,1,10,1,true": "bad id",
    "4,2014-02-03,,10,1,true": "bad store_nbr",
    "4,2014-02-03,1, 10,1,true": "bad item_nbr",
    "4,2014-02-03,1,10.0,1,true": "bad item_nbr",
    "4,2014-02-03,1,10,1e3,true": "bad unit_sales",
    "4,2014-02-03,1,10,1d,true": "bad unit_sales",
    "4,2014-02-03,1,10,nan,true": "bad unit_sales",
    '4,2014-02-03,1,10,"1,true': "bad unit_sales",
    "4,2014-02-03,1,10,1,yes": "bad onpromotion",
    "4,2014-02-03,1,10,1,true\r": "bad onpromotion",
    '4,2014-02-03,1,10,"1,5",true': "wrong number of fields",
    "4,2014-02-03,1,10,1": "wrong number of fields",
    "4;2014-02-03;1;10;1;true": "wrong number of fields",
    " ": "wrong number of fields",
    "junk, " * 5_000: "wrong number of fields",
}

SPREADSHEET_CSVS = (
    "date,store_nbr,item_nbr,unit_sales,onpromotion,family\n"
    "2014-01-02,1,10,-2,TRUE,TEA \n\n2014-01-03,1,10,NaN,,\n2014-01-04,1,10,1,maybe,TEA\n",
    " Stückzahlen ,note,Artikelnr., Datum,Filialnr.,note\r\n"
    ",x,10,2014-01-02,1,y\r\n1.5,,10,2014-01-02,1,\r\n1.5,,10,2014-01-02,1,\r\n2,10,2014-01-02,1",
    "Datum,Filialnr.,Artikelnr.,Stückzahlen,Familie,Family\n2014-01-02,1,10,1,TEA,TEA",
    "Datum,Filialnr.,Artikelnr.,Aktion\n2014-01-02,1,10,true",
    "datum,Filialnr.,Artikelnr.,Stückzahlen\n2014-01-02,1,10,1",
    "Datum,Filialnr.,Artikelnr.,Stückzahlen",
    "",
    None,
)

STORES = [
    (1, "Port, North", "Maravel", "A", 1),
    (2, ' Quay "Old" ', "Maravel", None, None),
    (3, "Peñón\\", "maravel", "B", 2),
    (4, None, "Maravel ", "", 2),
    (5, "Two\nLines", None, "1D", 3),
]

ITEMS = [
    (10, "TEA", 1, 0),
    (11, "TEA", 1, 1),
    (12, "Tea", None, None),
    (13, "TEA ", 2, 1),
    (14, None, 2, 0),
    (15, "CAFÉ, `No. 1`", 3, 1),
    (16, "NEVER SOLD", 3, 0),
    (LARGE_ITEM_NBR, "Tea", 4, 0),
]


def write_table(path: Path | str, name: str, rows: Sequence[tuple]) -> None:
    """Write rows of the input table ``name`` as one Parquet file."""
    records = [dict(zip(TABLE_COLUMNS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[name])), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_COLUMNS:
        write_table(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def days(start_date: str, end_date: str) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [start + timedelta(n) for n in range((end - start).days + 1)]


def make_edge_case_tables() -> Tables:
    """Build tables with data quality issues and heavy skew on one sales record and one date."""
    rng = random.Random(7)
    sales = _make_edge_case_sales(rng)
    lines = [*VALID_LINES, *SKIPPED_LINES, *INVALID_LINES]
    forecasts = [
        (run_id, store, item, day, rng.randrange(-64, 640) / 64)
        for run_id in ("best", "unrecorded")
        for store, item in ((1, 10), (2, 12), (1, 14), (9, 99), (5, 16))
        for day in days("2016-11-08", "2016-11-26")
        if rng.random() < 0.8
    ]
    weeks = days("2013-12-30", "2017-08-28")[::7]
    traffic = [
        (store, week, rng.choice([None, 0, 350, 420]))
        for store in (1, 2, 5)
        for week in weeks
        if rng.random() < 0.7
    ]
    oil_days = [day for day in days("2014-01-06", "2017-07-14") if day.weekday() < 5]
    return {
        "daily_sales": sales,
        "sales_updates": _make_edge_case_updates(rng, sales),
        "sales_csv_lines": [
            (line_no % 2, line_no, line) for line_no, line in enumerate(lines, 1)
        ],
        "planner_sheets": list(enumerate(SPREADSHEET_CSVS, 1)),
        "item_catalog": ITEMS,
        "store_master": STORES,
        "forecast_log": forecasts + forecasts[10:12] * 40,
        "oil_prices": [(day, rng.choice([None, 50.0, 61.37])) for day in oil_days],
        "holiday_calendar": [
            (date(2014, 1, 6), "national", None, "Kept", False),
            (date(2014, 1, 6), "national", None, "Kept", False),
            (date(2014, 1, 6), "state", "Maravel", None, None),
            (date(2014, 2, 3), "national", None, "Moved", True),
            (date(2014, 2, 10), "city", "Port, North", "Local", None),
            (date(2014, 2, 17), "city", None, "Nowhere", False),
            (date(2014, 3, 3), "state", "MARAVEL", "Upper case", False),
            (date(2014, 3, 10), "city", "Maravel", "Wrong reach", False),
            (date(2017, 7, 4), "national", "Anywhere", "With a place", False),
        ],
        "store_traffic": traffic + traffic[:20],
        "model_runs": _make_edge_case_runs(),
    }


def make_minimal_tables() -> Tables:
    """Build the edge-case tables with one training sale and one sale after each default cutoff."""
    sale_dates = date(2014, 2, 28), date(2014, 3, 1), date(2017, 7, 1)
    sales = [(sale_id, day, 1, 10, 2.0, None) for sale_id, day in enumerate(sale_dates)]
    return {**make_edge_case_tables(), "daily_sales": sales}


def make_known_signal_tables() -> Tables:
    """Build a gap-free quarter of sales: 10 + item index + 4 on weekends + 12 on promo + noise."""
    rng = random.Random(11)
    sales = []
    for day in days("2014-01-01", "2014-03-31"):
        for store in (1, 2, 3, 4):
            for index, (item, *_) in enumerate(ITEMS[:6]):
                on_promotion = rng.random() < 0.25
                units = 10 + index + 4 * (day.weekday() >= 5) + 12 * on_promotion
                sales.append(
                    (
                        len(sales),
                        day,
                        store,
                        item,
                        units + rng.uniform(-1, 1),
                        on_promotion,
                    )
                )
    return {"daily_sales": sales, "item_catalog": ITEMS, "store_master": STORES}


def make_exogenous_tables() -> Tables:
    """Build a year of sales: 10 + 8 on holidays + 4 after high oil prices + 2 after a busy week."""
    rng = random.Random(5)
    dates = days("2014-01-06", "2014-12-31")
    holidays = rng.sample(dates, 90)
    prices = {day: rng.choice([50.0, 90.0]) for day in days("2014-01-01", "2014-12-31")}
    weekly_traffic = {
        day: rng.choice([100, 900]) for day in days("2013-12-30", "2014-12-31")[::7]
    }
    sales = []
    for day in dates:
        high_oil_price = prices[day - timedelta(1)] > 50
        high_traffic = weekly_traffic[day - timedelta(day.weekday() + 7)] > 100
        units = 10.0 + 8 * (day in holidays) + 4 * high_oil_price + 2 * high_traffic
        sales.append((len(sales), day, 1, 10, units, False))
    return {
        "daily_sales": sales,
        "item_catalog": ITEMS,
        "store_master": STORES,
        "holiday_calendar": [
            (day, "national", None, "Feast", False) for day in holidays
        ],
        "oil_prices": list(prices.items()),
        "store_traffic": [(1, *week) for week in weekly_traffic.items()],
    }


def _make_edge_case_sales(rng: random.Random) -> list[tuple]:
    calendar = [
        *days("2013-12-24", "2014-04-03"),
        *days("2016-11-01", "2016-11-24"),
        *days("2017-06-15", "2017-07-20"),
    ]
    density_by_series = {
        (1, 10): 0.95,
        (1, 11): 0.5,
        (1, 14): 0.3,
        (2, 12): 0.7,
        (2, LARGE_ITEM_NBR): 0.2,
        (3, 13): 0.4,
        (3, 15): 0.03,
        (9, 99): 0.3,
    }
    amounts = [None, -2.0, 0.0, 0.125, 1.0, 1.0, 2.0, 3.0, 5.5, 80.0]
    records = [
        (day, *series, rng.choice(amounts), rng.choice([None, False, False, True]))
        for day in calendar
        for series, density in density_by_series.items()
        for _ in range(rng.choice([1] * 9 + [2]))
        if rng.random() < density
    ]
    records += [(day, 4, 10, 3.0, False) for day in days("2014-01-10", "2014-03-10")]
    records += [(day, 6, 11, None, None) for day in days("2017-06-29", "2017-07-02")]
    records += [(date(2017, 7, 9), 7, 10, 4.0, True)]
    records += [(date(2017, 7, 3), 1, 10, float(n % 5), None) for n in range(200)]
    for _ in range(40):
        out_of_order_record = records.pop(rng.randrange(len(records)))
        records.insert(rng.randrange(len(records)), out_of_order_record)
    sales = [(sale_id, *record) for sale_id, record in enumerate(records, 1)]
    hot_row = next(row for row in sales if row[1:4] == (date(2017, 7, 3), 1, 10))
    sales += rng.sample(sales, 30) + [hot_row] * 500
    rng.shuffle(sales)
    return sales


def _make_edge_case_updates(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    existing_keys = sorted({row[1:4] for row in sales})
    update_keys = rng.sample(existing_keys, 40) + [
        (day, 8, 10) for day in days("2015-01-01", "2015-01-09")
    ]
    update_keys += [(day, 1, 10) for day in days("2015-05-01", "2015-05-05")]
    updates = [
        (
            update_id,
            datetime(2017, 9, 1, rng.randrange(4), tzinfo=timezone.utc),
            *rng.choice(update_keys),
            rng.choice([None, -1.0, 1.0, 7.25]),
            rng.choice([None, False, True]),
            rng.random() < 0.3,
        )
        for update_id in range(1, 200)
    ]
    updates += rng.sample(updates, 30)
    rng.shuffle(updates)
    return updates


def _make_edge_case_runs() -> list[tuple]:
    def make_run(run_id, experiment, status, hour, metrics, features=None) -> tuple:
        started_at = datetime(2017, 1, 1, hour, tzinfo=timezone.utc)
        params = [{"name": "depth", "setting": None}, None]
        entries = metrics and [
            {"name": name, "amount": amount} for name, amount in metrics
        ] + [None]
        return (
            run_id,
            experiment,
            None,
            status,
            started_at,
            params,
            entries,
            features,
            None,
        )

    feature_cols = [
        "lag_7",
        None,
        "family_Tea",
        "family_TEA ",
        "units",
        "year",
        "LAG_1",
        "family_",
    ]
    feature_cols += [
        "item_nbr",
        "onpromotion",
        "perishable",
        "family_CAFÉ, `No. 1`",
        "lag_7",
        "family",
    ]
    return [
        make_run(
            "best", "items", "FINISHED", 1, [("MAE", 9.0), ("MAE", 2.0), ("MAE", None)]
        ),
        make_run(
            "later", "items", "FINISHED", 2, [("MAE", 2.0), ("RMSE", 3.0)], ["month"]
        ),
        make_run("failed", "items", "FAILED", 9, [("MAE", 0.1)], ["weekday"]),
        make_run(
            "cased", "Items", "FINISHED", 3, [("mae", 0.1), ("MAE", 4.0)], feature_cols
        ),
        make_run("tied", None, "FINISHED", 3, [("MAE", 1.0)], ["lag_1"]),
        make_run("bare", "items", "FINISHED", 4, None, []),
    ]
