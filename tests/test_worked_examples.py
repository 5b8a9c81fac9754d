"""Small test cases with expected results computed by hand, independently of the SQL definitions."""

from datetime import date

import pytest

from shelfcast.catalog import JOBS
from shelfcast.operators.columns import align_features
from shelfcast.operators.features import make_features
from shelfcast.sources.published import read_published
from tests import made_up
from tests.compare import rows


def jan_date(day: int) -> date:
    """Return the date for a day number, where day 1 is 2014-01-01 and day 6 is a Monday."""
    return date.fromordinal(date(2013, 12, 31).toordinal() + day)


def make_sale(
    day: int, units: float, promoted: bool = False, store: int = 1, item: int = 10
) -> tuple:
    return jan_date(day), store, item, float(units), promoted


def approx_rows(expected: list[tuple]) -> list:
    return [pytest.approx(row) for row in expected]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, sales, *columns, settings=None, **tables):
        sales_with_ids = [(sale_id, *sale) for sale_id, sale in enumerate(sales)]
        lookup_tables = {"item_catalog": made_up.ITEMS, "store_master": made_up.STORES}
        data_dir = made_up.write_tables(
            tmp_path, {"daily_sales": sales_with_ids, **lookup_tables, **tables}
        )
        return rows(JOBS[job_name](spark, data_dir, **(settings or {})), *columns)

    return run_job


def test_store_closures_include_days_after_last_sale(run):
    sales = [make_sale(day, 1) for day in (1, 2, 4, 5)] + [
        make_sale(2, 1, store=2),
        make_sale(5, 1, store=3),
    ]
    assert run("store_closures", sales) == [
        (1, jan_date(3), "gap", True),
        (2, jan_date(3), "after_last_sale", True),
        (2, jan_date(4), "after_last_sale", False),
        (2, jan_date(5), "after_last_sale", False),
    ]


def test_holiday_features(run):
    holidays = [
        (jan_date(3), "state", "Maravel", None, None),
        (jan_date(5), "national", None, None, True),
        (jan_date(9), "national", None, None, False),
    ]
    sales = [
        make_sale(1, 1),
        make_sale(3, 1),
        make_sale(5, 1),
        make_sale(10, 1),
        make_sale(3, 1, store=3),
    ]
    columns = "store_nbr", "date", "is_holiday", "days_since_holiday", "days_to_holiday"
    assert run("holiday_features", sales, *columns, holiday_calendar=holidays) == [
        (1, jan_date(1), False, None, 2),
        (1, jan_date(3), True, 0, 0),
        (1, jan_date(5), False, 2, 4),
        (1, jan_date(10), False, 1, None),
        (3, jan_date(3), False, None, 6),
    ]


def test_oil_price_features(run):
    prices = [(jan_date(2), 50.0), (jan_date(3), None), (jan_date(6), 60.0)]
    sales = [make_sale(day, 1) for day in (2, 6, 7)]
    columns = "date", "price_date", "oil_price"
    assert run("oil_price_features", sales, *columns, oil_prices=prices) == [
        (jan_date(2), None, None),
        (jan_date(6), jan_date(2), 50.0),
        (jan_date(7), jan_date(6), 60.0),
    ]


def test_weekly_promo_share(run):
    sales = [
        make_sale(0, 1, True),
        make_sale(0, 2),
        make_sale(5, -4),
        make_sale(6, 3, True),
        make_sale(20, 5),
    ]
    assert [row[2:] for row in run("weekly_promo_share", sales)] == [
        (jan_date(-1), 2, 1, 0.5, 3.0, None),
        (jan_date(6), 1, 1, 1.0, 3.0, 0.5),
        (jan_date(20), 1, 0, 0.0, 5.0, None),
    ]


def test_store_traffic_features(run):
    traffic = [
        (1, jan_date(-1), 7),
        (1, jan_date(6), 4),
        (1, jan_date(6), 4),
        (1, jan_date(13), 0),
    ]
    sales = [make_sale(6, 2), make_sale(12, 8, item=11), make_sale(13, 1)]
    assert run("store_traffic_features", sales, store_traffic=traffic) == [
        (1, jan_date(6), 10.0, 4, 7, 2.5),
        (1, jan_date(13), 1.0, 0, 4, None),
    ]


def test_rolling_origin_backtest(run):
    sales = [make_sale(6, 3), make_sale(13, 4), make_sale(34, 6.5), make_sale(35, 4)]
    assert run("rolling_origin_backtest", sales) == approx_rows(
        [
            (1, jan_date(1), 2, 2, 3.5, 12.5**0.5),
            (1, jan_date(32), 2, 1, 3.5, 12.5**0.5),
        ]
    )


def test_calendar_lag_features(run):
    sales = [make_sale(1, 7), make_sale(2, 14), make_sale(8, 21), make_sale(10, 1)]
    assert run(
        "calendar_lag_features", sales, "date", "lag_1", "lag_7", "roll_mean_7"
    ) == [
        (jan_date(1), 0, 0, 0),
        (jan_date(2), 7, 0, 0),
        (jan_date(8), 0, 7, 3),
        (jan_date(10), 0, 0, 3),
    ]


def test_promo_uplift_by_family(run):
    sales = [
        make_sale(1, 2),
        make_sale(2, 4),
        make_sale(3, 9, True),
        make_sale(4, 7, True),
    ]
    sales += [
        make_sale(1, 12, item=11),
        make_sale(2, 20, True, item=11),
        make_sale(1, 99, True, store=2),
    ]
    assert run("promo_uplift_by_family", sales) == approx_rows([("TEA", 2, 3, 6, 6, 2)])


INTERMITTENT_SALES = [
    make_sale(1, 2),
    make_sale(4, 6),
    make_sale(6, 4),
    make_sale(10, -1),
]


def test_intermittency_profile(run):
    assert run("intermittency_profile", INTERMITTENT_SALES) == approx_rows(
        [(1, 10, 10, 3, 0.7, 2.5, 4, 6, 0.5)]
    )


def test_croston_forecast(run):
    assert run("croston_forecast", INTERMITTENT_SALES) == approx_rows(
        [(1, 10, 3, jan_date(6), 2.56, 1.28, 2)]
    )


def test_croston_backtest(run):
    sales = [*INTERMITTENT_SALES[:3], make_sale(8, 5), make_sale(9, 0)]
    assert run("croston_backtest", sales, settings={"holdout_days": 2}) == approx_rows(
        [
            (1, 10, "croston", 7, 3, 5, 4, 2.5, 6.5**0.5),
            (1, 10, "lag_7", 7, 3, 5, 2, 1.5, 4.5**0.5),
            (1, 10, "weekday_mean", 7, 3, 5, 2, 1.5, 4.5**0.5),
        ]
    )


def test_damp_sales_peaks(run):
    sales = [make_sale(day, 2 * day) for day in range(1, 8)] + [
        make_sale(8, 90),
        make_sale(9, 90, True),
    ]
    damped_rows = run(
        "damp_sales_peaks", sales, "date", "usual_units", "is_peak", "damped_units"
    )
    assert damped_rows[6:] == [
        (jan_date(7), None, False, 14),
        (jan_date(8), 8, True, 28),
        (jan_date(9), 9, True, 90),
    ]


def test_forecast_intervals(run):
    sales = [make_sale(1, item, item=item) for item in range(1, 11)] + [
        make_sale(15, 19)
    ]
    forecast_log = [("r", 1, item, jan_date(1), 2.0) for item in range(1, 11)]
    forecast_log += [("r", 1, 10, jan_date(day), 4.0) for day in (15, 16)]
    columns = "date", "n_history", "y_low", "y_high", "covered"
    assert run("forecast_intervals", sales, *columns, forecast_log=forecast_log)[
        10:
    ] == [
        (jan_date(15), 10, 2.0, 18.0, False),
        (jan_date(16), 1, None, None, None),
    ]
