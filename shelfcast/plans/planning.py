"""Jobs that produce forecast windows for planners at store, store-family and store-item level.

A window scores historical dates, using the actual units sold before each date. Each level has its
own output directory (``store``, ``store_family``, ``store_item``) containing ``forecast`` (the
windows), ``forecast_csv`` (their CSV export), ``summary`` (one summary per window) and
``missing_days`` (each series' first date, last date and missing days).
"""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.errors import mae
from shelfcast.models.experiments import Outcome, stored_model, train_and_record
from shelfcast.models.regression import ROUTINE_TREES, TreeSettings, fit_boosted_trees
from shelfcast.models.run_store import Run, RunStore, stable_run_id
from shelfcast.operators.columns import UNKNOWN_FAMILY, ensure_columns
from shelfcast.operators.coverage import summarize_calendar_gaps, filter_eligible_series
from shelfcast.operators.features import (
    ITEM_FEATURES,
    STORE_FEATURES,
    family_feature_names,
    make_features,
    make_series_features,
)
from shelfcast.operators.filters import filter_equals, split_by_time, union_batches
from shelfcast.operators.forecasts import (
    validate_horizon,
    summarize_forecast_windows,
    select_forecast_window,
)
from shelfcast.operators.lookups import get_family_names
from shelfcast.operators.reconciliation import validate_coherence, reconcile
from shelfcast.operators.series import (
    ALL_ITEMS,
    LEVEL_KEYS,
    LEVEL_SERIES,
    build_series,
    daily_totals,
    aggregate_family_totals,
)
from shelfcast.session import map_concurrently, run_concurrently
from shelfcast.sources.csv_files import export_forecast_csv
from shelfcast.sources.published import get_current_version, publish
from shelfcast.sources.storage import materialize, resolve_output_dir
from shelfcast.sources.tables import (
    read_items,
    read_period_sales,
    records_to_df,
    table_fingerprint,
)

# Key columns in each level's forecast output. Store totals use the sentinel item_nbr -1.
WINDOW_KEYS = {**LEVEL_KEYS, "store": SERIES_KEYS}
SELECTED_WINDOWS = """
    series_level string, store_nbr bigint, family string, item_nbr bigint, date date,
    y_true double, y_pred double
"""
MIN_DAYS_CHOICES = range(5, 61)


@dataclass(frozen=True)
class ForecastRequest:
    """Parameters of a planner's forecast request.

    Series are built from sales between ``start`` and ``end`` inclusive, read from the snapshot at
    ``snapshot_dir`` if given and from the full sales table otherwise. ``store_nbr``, ``family`` and
    ``item_nbr`` filter the series. A window is the first ``horizon`` rows on or after
    ``first_day``.

    Scoring uses the model from ``run_id``, which must have been trained at the same series level.
    Without a run ID, a model is trained on all stores' data before ``cutoff`` and logged, unless
    the run store already has one for the same inputs and settings.
    """

    run_id: str | None = None
    snapshot_dir: str | None = None
    store_nbr: int | None = None
    family: str | None = None
    item_nbr: int | None = None
    start: date = defaults.QUARTER_START
    end: date = defaults.QUARTER_END
    cutoff: date = defaults.QUARTER_CUTOFF
    first_day: date = defaults.QUARTER_CUTOFF
    horizon: int = defaults.HORIZON
    show_actuals: bool = True
    trees: TreeSettings = ROUTINE_TREES

    def __post_init__(self) -> None:
        validate_horizon(self.horizon)

    @property
    def selection(self) -> dict[str, object]:
        """The filters set on this request, as a mapping of column name to value."""
        filters = {
            "store_nbr": self.store_nbr,
            "family": self.family,
            "item_nbr": self.item_nbr,
        }
        return {column: value for column, value in filters.items() if value is not None}


STANDARD_WINDOW = ForecastRequest()


def forecast_store_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    window: ForecastRequest = STANDARD_WINDOW,
) -> DataFrame:
    """Score, summarise and export the forecast of each store's daily total (``item_nbr`` -1)."""
    job_dir = resolve_output_dir(spark, output_dir, "forecast_store_totals")
    store = RunStore.of_job(spark, runs_dir, job_dir)
    return build_forecast_report(store, data_dir, job_dir, "store", window)


def forecast_store_families(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    window: ForecastRequest = STANDARD_WINDOW,
) -> DataFrame:
    """Score, summarise and export the forecast of each store-family series."""
    job_dir = resolve_output_dir(spark, output_dir, "forecast_store_families")
    store = RunStore.of_job(spark, runs_dir, job_dir)
    return build_forecast_report(store, data_dir, job_dir, "store_family", window)


def forecast_store_items(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    window: ForecastRequest = STANDARD_WINDOW,
    min_days: int = defaults.MIN_DAYS,
) -> DataFrame:
    """Score, summarise and export forecasts of store-item series with at least ``min_days`` days."""
    job_dir = resolve_output_dir(spark, output_dir, "forecast_store_items")
    store = RunStore.of_job(spark, runs_dir, job_dir)
    return build_forecast_report(
        store, data_dir, job_dir, "store_item", window, min_days
    )


def forecast_planner_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    runs_dir: str | None = None,
    level: str | None = None,
    window: ForecastRequest = STANDARD_WINDOW,
    min_days: int = defaults.MIN_DAYS,
) -> DataFrame:
    """Forecast only the selected store, family or item, reusing stored models.

    Forecasts all three levels if ``level`` is not given. Unset filters default to the store with
    the most sales rows, its family with the most sales rows, and its item with the most observed
    days. Items need at least ``min_days`` observed days, and a selection with no sales yields an
    empty window. Uses the run store at ``runs_dir`` if given and creates a new one otherwise.
    """
    if level not in (None, *LEVEL_KEYS):
        raise ValueError(f"level must be one of {', '.join(LEVEL_KEYS)}, not {level!r}")
    if min_days not in MIN_DAYS_CHOICES:
        raise ValueError(f"min_days must be from 5 to 60, not {min_days}")
    job_dir = resolve_output_dir(spark, output_dir, "forecast_planner_selection")
    store = RunStore(spark, resolve_output_dir(spark, runs_dir, "runs"))
    sales, store_nbr = _read_request_sales(spark, data_dir, window), window.store_nbr
    if store_nbr is None:
        store_nbr = _most_frequent_value(sales.groupBy("store_nbr").count())

    def forecast_level(level: str) -> DataFrame:
        store_sales = filter_equals(sales, store_nbr=store_nbr)
        filters = dict(window.selection)
        if level == "store_family" and window.family is None:
            totals = aggregate_family_totals(store_sales, read_items(spark, data_dir))
            filters["family"] = _most_frequent_value(
                totals.groupBy("family").sum("n_rows")
            )
        if level == "store_item" and window.item_nbr is None:
            filters["item_nbr"] = _most_frequent_value(
                filter_eligible_series(store_sales, ["item_nbr"], min_days)
            )
        keys = {key: filters.get(key, store_nbr) for key in LEVEL_KEYS[level]}
        if None in keys.values():
            return records_to_df(spark, [], SELECTED_WINDOWS)
        request = replace(window, **{"family": None, "item_nbr": None, **keys})
        required_days = min_days if level == "store_item" else None
        forecast = build_forecast_report(
            store, data_dir, job_dir, level, request, required_days
        )
        column_defaults = {
            "series_level": level,
            "family": UNKNOWN_FAMILY,
            "item_nbr": ALL_ITEMS,
        }
        return ensure_columns(forecast, {**column_defaults, "y_true": None})

    forecasts = map_concurrently(
        spark, forecast_level, [level] if level else LEVEL_KEYS
    )
    windows = union_batches([records_to_df(spark, [], SELECTED_WINDOWS), *forecasts])
    return windows if window.show_actuals else windows.drop("y_true")


def reconcile_forecast_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: date = defaults.QUARTER_START,
    first_day: date = defaults.QUARTER_CUTOFF,
    horizon: int = defaults.HORIZON,
    trees: TreeSettings = ROUTINE_TREES,
) -> DataFrame:
    """Reconcile store, family and item forecasts over ``horizon`` calendar days so they add up.

    Trains one model per level on data from ``start`` up to, but excluding, ``first_day``. Items
    with no family are grouped under "UNKNOWN". Publishes ``forecasts`` (returned) and ``levels``,
    which holds each level's mean absolute adjustment and its MAE before and after reconciliation.
    """
    validate_horizon(horizon)
    job_dir = resolve_output_dir(spark, output_dir, "reconcile_forecast_levels")
    sales = read_period_sales(
        spark, data_dir, start, first_day + timedelta(days=horizon - 1)
    )
    totals = build_series(sales, read_items(spark, data_dir), keep_unknown=True)
    features_df = materialize(make_series_features(totals, LEVEL_SERIES))

    def forecast_level(level: str) -> DataFrame:
        train, test = split_by_time(
            filter_equals(features_df, series_level=level), first_day
        )
        return fit_boosted_trees(train, STORE_FEATURES, trees).score(test, LEVEL_SERIES)

    level_forecasts = union_batches(map_concurrently(spark, forecast_level, LEVEL_KEYS))
    base_forecasts = materialize(
        level_forecasts.withColumnRenamed("y_pred", "base_pred")
    )
    reconciled = reconcile(base_forecasts)
    validate_coherence(reconciled)
    published = publish(reconciled, f"{job_dir}/forecasts")
    level_metrics = published.groupBy("series_level").agg(
        avg(F.abs("adjustment")).alias("mean_adjustment"),
        avg(F.abs(col("base_pred") - col("y_true"))).alias("mae_before"),
        mae().alias("mae_after"),
    )
    publish(level_metrics, f"{job_dir}/levels")
    return published


def build_forecast_report(
    store: RunStore,
    data_dir: str,
    job_dir: str,
    level: str,
    window: ForecastRequest,
    min_days: int | None = None,
) -> DataFrame:
    """Score a `ForecastRequest` at one level and publish the forecast and its reports.

    If ``min_days`` is set, only series with at least that many observed days are scored.
    """
    spark = store.spark
    keys = WINDOW_KEYS[level]
    level_dir = f"{job_dir}/{level}"
    selected_features = _build_level_features(spark, data_dir, level, window)
    unfiltered_request = replace(window, store_nbr=None, family=None, item_nbr=None)
    get_all_features = cache(
        lambda: materialize(
            _build_level_features(spark, data_dir, level, unfiltered_request)
        )
    )
    run = Run(
        f"{level}-demand",
        "planner_trees",
        _build_model_id(spark, data_dir, level, window),
    )

    def train_model() -> Outcome:
        train, test = split_by_time(get_all_features(), window.cutoff)
        family_cols = (
            [] if level == "store" else family_feature_names(get_family_names(train))
        )
        feature_cols = [
            *(ITEM_FEATURES if level == "store_item" else STORE_FEATURES),
            *family_cols,
        ]
        return train_and_record(
            store, run, train, test, feature_cols, window.trees, level
        )

    requested_model = store.load_model(window.run_id, level) if window.run_id else None
    features_df = (
        materialize(selected_features) if window.selection else get_all_features()
    )
    model, gaps = run_concurrently(
        spark,
        lambda: requested_model or stored_model(store, run, train_model),
        lambda: publish(
            summarize_calendar_gaps(features_df, keys), f"{level_dir}/missing_days"
        ),
    )
    scoring_df = select_forecast_window(
        features_df, keys, window.first_day, window.horizon
    )
    if min_days:
        scoring_df = scoring_df.join(
            gaps.filter(col("observed_days") >= min_days), list(keys), "semi"
        )
    scored = model.score(scoring_df, keys)
    forecast = publish(
        scored if window.show_actuals else scored.drop("y_true"),
        f"{level_dir}/forecast",
    )
    run_concurrently(
        spark,
        lambda: publish(
            summarize_forecast_windows(forecast, keys), f"{level_dir}/summary"
        ),
        lambda: export_forecast_csv(forecast, keys, f"{level_dir}/forecast_csv"),
    )
    return forecast


def _build_level_features(
    spark: SparkSession, data_dir: str, level: str, window: ForecastRequest
) -> DataFrame:
    """Build features for the selected series, pushing store and item filters down to the scan."""
    if level != "store_item" and (
        invalid_keys := window.selection.keys() - LEVEL_KEYS[level]
    ):
        raise ValueError(
            f"{level} series cannot be selected by {', '.join(sorted(invalid_keys))}"
        )
    key_filters = {
        key: value for key, value in window.selection.items() if key in SERIES_KEYS
    }
    sales = filter_equals(_read_request_sales(spark, data_dir, window), **key_filters)
    if level == "store":
        totals = daily_totals(sales, LEVEL_KEYS[level])
        return make_series_features(
            totals.withColumn("item_nbr", lit(ALL_ITEMS).cast("bigint"))
        )
    items = read_items(spark, data_dir)
    families = None if window.family is None else [window.family]
    if level == "store_item":
        return make_features(sales, items, families)
    totals = aggregate_family_totals(sales, items, ["store_nbr"])
    filtered_totals = (
        filter_equals(totals, family=window.family) if families else totals
    )
    return make_series_features(filtered_totals, LEVEL_KEYS[level])


def _build_model_id(
    spark: SparkSession, data_dir: str, level: str, window: ForecastRequest
) -> str:
    tables = [] if level == "store" else ["item_catalog"]
    tables += [] if window.snapshot_dir else ["daily_sales"]
    fingerprints = [table_fingerprint(spark, data_dir, name) for name in tables]
    snapshot_version = window.snapshot_dir and get_current_version(
        spark, window.snapshot_dir
    )
    period = window.start, window.cutoff, window.end
    return stable_run_id(level, fingerprints, snapshot_version, period, window.trees)


def _most_frequent_value(counts: DataFrame) -> object:
    """Return the most frequent value from (value, count) rows, breaking ties by lowest value."""
    value_col, count_col = counts.columns
    top_row = counts.orderBy(desc(count_col), value_col).first()
    return top_row[0] if top_row else None


def _read_request_sales(
    spark: SparkSession, data_dir: str, window: ForecastRequest
) -> DataFrame:
    return read_period_sales(
        spark, data_dir, window.start, window.end, window.snapshot_dir
    )
