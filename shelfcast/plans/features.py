"""Jobs that build feature tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, try_divide

from shelfcast import defaults
from shelfcast.defaults import SERIES_KEYS, SERIES_DAY_KEYS
from shelfcast.functions.dates import week_start
from shelfcast.functions.sales import demand
from shelfcast.models.run_store import latest_manifest
from shelfcast.operators import external, features
from shelfcast.operators.columns import (
    align_features,
    build_feature_columns,
    category_indicator,
    one_hot,
    select_features,
)
from shelfcast.operators.filters import split_label
from shelfcast.operators.history import (
    add_calendar_history_features,
    cap_outliers,
    make_sequences,
)
from shelfcast.operators.lookups import get_sold_families, get_top_families
from shelfcast.operators.profiling import compute_feature_drift
from shelfcast.operators.series import day_rows, build_series_vectors
from shelfcast.sources.manifest import manifest_table, save_manifest
from shelfcast.sources.published import new_version, publish
from shelfcast.sources.storage import resolve_output_dir
from shelfcast.sources.tables import read_items, read_sales, read_stores, read_table


def model_features(
    spark: SparkSession, data_dir: str, *, n_families: int = defaults.N_FAMILIES
) -> DataFrame:
    """Build the standard model features and the label ``units`` for every daily sales row.

    ``family_1``, ``family_2``, ... one-hot encode the largest families, ordered by name.
    """
    items_df = read_items(spark, data_dir)
    families = dict(enumerate(get_top_families(items_df, n_families), start=1))
    indicator_cols = [
        (category_indicator("family", families[i]) if i in families else lit(0)).alias(
            f"family_{i}"
        )
        for i in range(1, n_families + 1)
    ]
    feature_cols = [name for name in features.ITEM_FEATURES if name not in SERIES_KEYS]
    features_df = features.make_features(read_sales(spark, data_dir), items_df)
    return features_df.select(*SERIES_DAY_KEYS, "units", *feature_cols, *indicator_cols)


def metadata_features(
    spark: SparkSession, data_dir: str, *, cutoff: date = defaults.QUARTER_CUTOFF
) -> DataFrame:
    """Build features with store and item attributes; history features reset at the cutoff."""
    stores_df = read_stores(spark, data_dir)
    items_df = read_items(spark, data_dir)
    feature_cols = [
        name for name in features.METADATA_FEATURES if name not in SERIES_KEYS
    ]
    features_df = features.make_metadata_features(
        read_sales(spark, data_dir), stores_df, items_df, cutoff
    )
    return features_df.select(*SERIES_DAY_KEYS, "side", "units", *feature_cols)


def feature_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the ordered feature list, with an indicator per family sold, and read it back."""
    job_dir = resolve_output_dir(spark, output_dir, "feature_manifest")
    families = get_sold_families(
        read_sales(spark, data_dir), read_items(spark, data_dir)
    )
    manifest = [*features.ITEM_FEATURES, *features.family_feature_names(families)]
    with new_version(spark, f"{job_dir}/manifest") as version_dir:
        save_manifest(spark, manifest, version_dir)
    return manifest_table(spark, version_dir)


def align_to_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align daily features to the latest finished run's manifest; return no rows if none exists."""
    manifest = latest_manifest(read_table(spark, data_dir, "model_runs"))
    features_df = features.make_features(
        read_sales(spark, data_dir), read_items(spark, data_dir)
    )
    feature_array = array(*build_feature_columns(features_df, manifest)).cast(
        "array<double>"
    )
    return features_df.filter(lit(bool(manifest))).select(
        *SERIES_DAY_KEYS, feature_array.alias("features")
    )


def export_training_matrices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = defaults.HISTORY_CUTOFF,
    n_families: int = defaults.N_FAMILIES,
) -> DataFrame:
    """Write numeric train and test ``matrices`` with their ``manifest``, and report feature drift.

    The matrices let other tools train on the same features. They are the ``side=train`` and
    ``side=test`` partitions of one table. Each row has its original keys as ``store_id``,
    ``item_id`` and ``date``, the label ``units``, and then the features in manifest order.

    Returns each feature's mean in both splits and the ``drift`` between them in training standard
    deviations. High drift means the test values are poorly represented in the training data.
    """
    job_dir = resolve_output_dir(spark, output_dir, "export_training_matrices")
    items_df = read_items(spark, data_dir)
    families = get_top_families(items_df, n_families)
    features_df = features.make_features(read_sales(spark, data_dir), items_df)
    inputs_df = features_df.select("date", "units", *features.ITEM_FEATURES, "family")
    manifest = [
        *select_features(inputs_df).columns,
        *features.family_feature_names(families),
    ]
    encoded_df = one_hot(inputs_df, "family", families).withColumns(
        {"store_id": col("store_nbr"), "item_id": col("item_nbr")}
    )
    aligned_df = align_features(
        encoded_df, manifest, ["store_id", "item_id", "date", "units"]
    )
    with_split_df = aligned_df.withColumn("side", split_label(cutoff))
    published_df = publish(with_split_df, f"{job_dir}/matrices", partition_by=["side"])
    with new_version(spark, f"{job_dir}/manifest") as version_dir:
        save_manifest(spark, manifest, version_dir)
    return compute_feature_drift(
        published_df.filter("side = 'train'"),
        published_df.filter("side = 'test'"),
        manifest,
    )


def damp_sales_peaks(
    spark: SparkSession, data_dir: str, *, n_rows: int = 28, spreads: float = 5.0
) -> DataFrame:
    """Detect outliers relative to each series' recent level, and cap those without a promotion.

    ``damped_units`` can replace ``units`` in training, so that a single bulk order distorts neither
    the target nor the following week of lag features.
    """
    return cap_outliers(
        day_rows(read_sales(spark, data_dir)), SERIES_KEYS, n_rows, spreads
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history features using calendar-day offsets, so lags stay correct across date gaps."""
    return add_calendar_history_features(
        day_rows(read_sales(spark, data_dir)).drop("onpromotion")
    )


def item_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    window: int = defaults.SEQUENCE_DAYS,
    cutoff: date = defaults.QUARTER_CUTOFF,
) -> DataFrame:
    """Convert each zero-filled series to input sequences with next-day targets and split labels."""
    vectors_df = build_series_vectors(
        day_rows(read_sales(spark, data_dir)), SERIES_KEYS
    )
    sequences_df = make_sequences(vectors_df, SERIES_KEYS, window)
    return sequences_df.withColumn("side", split_label(cutoff, "target_date"))


def series_block_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = 3
) -> DataFrame:
    """Assign whole series to unshuffled cross-validation folds of nearly equal size."""
    return features.assign_series_folds(read_sales(spark, data_dir), n_folds)


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a store holiday flag, days since the last holiday and days to the next to daily sales."""
    sales_df = read_sales(spark, data_dir)
    holidays_df = read_table(spark, data_dir, "holiday_calendar")
    calendar_df = external.build_holiday_features(
        sales_df, read_stores(spark, data_dir), holidays_df
    )
    daily_df = day_rows(sales_df).join(calendar_df, ["store_nbr", "date"], "left")
    return daily_df.select(
        *SERIES_DAY_KEYS, "units", "is_holiday", "days_since_holiday", "days_to_holiday"
    )


def oil_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each sales row to the latest oil price known before its date."""
    sales_df = read_sales(spark, data_dir).select("id", "date", *SERIES_KEYS)
    return external.add_oil_price(sales_df, read_table(spark, data_dir, "oil_prices"))


def weekly_promo_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the promotion share per series and week, with a one-week lag as a feature."""
    return external.compute_weekly_promo_share(read_sales(spark, data_dir))


def store_traffic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each store's weekly sales to its receipt counts, with a one-week lag as a feature."""
    weekly_sales_df = (
        read_sales(spark, data_dir)
        .groupBy("store_nbr", week_start("date").alias("week_start"))
        .agg(F.sum(demand()).alias("units"))
    )
    with_traffic_df = external.add_store_traffic(
        weekly_sales_df, read_table(spark, data_dir, "store_traffic")
    )
    return with_traffic_df.withColumn(
        "units_per_receipt", try_divide("units", "receipts")
    )
