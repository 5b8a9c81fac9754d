"""Jobs that clean, enrich, sample and split the sales table for modelling."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast import defaults
from shelfcast.functions.dates import weekday_label
from shelfcast.operators.cleaning import with_calendar_columns, clean
from shelfcast.operators.dataset import prepare_dataset
from shelfcast.operators.filters import filter_equals, split_by_time, union_batches
from shelfcast.operators.lookups import (
    join_and_filter_families,
    join_items,
    join_stores,
    rank_families,
    get_top_families,
    filter_known_families,
)
from shelfcast.operators.profiling import (
    collect_distinct_values,
    profile_split,
    value_counts,
)
from shelfcast.operators.sampling import sample_rows
from shelfcast.sources.published import publish, publish_all
from shelfcast.sources.snapshots import write_snapshot
from shelfcast.sources.storage import resolve_output_dir
from shelfcast.sources.tables import (
    read_items,
    read_period_sales,
    read_sales,
    read_stores,
    records_to_df,
)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales rows and add calendar columns."""
    sales = with_calendar_columns(clean(read_sales(spark, data_dir)))
    return sales.withColumn("weekday_name", weekday_label(col("weekday")))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join store and item attributes onto the sales rows; unmatched keys get nulls."""
    with_stores = join_stores(read_sales(spark, data_dir), read_stores(spark, data_dir))
    return join_items(with_stores, read_items(spark, data_dir))


def sample_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    sample_size: int = defaults.SAMPLE_SIZE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Draw a reproducible uniform sample of an exact size, for quick experiments."""
    return sample_rows(read_sales(spark, data_dir), sample_size, seed)


def prepare_region_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    state: str = defaults.STATE,
    sample_size: int | None = defaults.SAMPLE_SIZE,
    seed: int = defaults.SEED,
    n_families: int = defaults.N_FAMILIES,
) -> DataFrame:
    """Build the modelling snapshot from a sample of one state's cleaned sales in the top families.

    Sampling happens before the family filter and is skipped if ``sample_size`` is None. Publishes
    ``snapshot`` (returned), partitioned by month, and the ``stores`` and ``families`` reports.
    """
    job_dir = resolve_output_dir(spark, output_dir, "prepare_region_snapshot")
    stores = read_stores(spark, data_dir)
    items = read_items(spark, data_dir)
    sales = read_sales(spark, data_dir)
    families = get_top_families(items, n_families)
    dataset = prepare_dataset(sales, stores, items, state, families, sample_size, seed)
    snapshot = write_snapshot(dataset, f"{job_dir}/snapshot", regroup=True)
    families_df = records_to_df(
        spark, [{"family": family} for family in families], "family string"
    )
    reports = {
        "stores": filter_equals(stores, state=state).drop("state"),
        "families": families_df.join(
            value_counts(snapshot, "family"), "family", "left"
        ).fillna(0),
    }
    publish_all(reports, job_dir)
    return snapshot


def cut_quarter_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    snapshot_dir: str | None = None,
    start: date = defaults.QUARTER_START,
    end: date = defaults.QUARTER_END,
    n_families: int = defaults.N_FAMILIES,
) -> DataFrame:
    """Filter a snapshot to the modelling period and publish the result as ``quarter``.

    Without ``snapshot_dir``, first writes a ``snapshot`` of the top families across all stores.
    """
    job_dir = resolve_output_dir(spark, output_dir, "cut_quarter_snapshot")
    if not snapshot_dir:
        snapshot_dir = f"{job_dir}/snapshot"
        items = read_items(spark, data_dir)
        sales = clean(read_sales(spark, data_dir)).drop("id")
        filtered_sales = join_and_filter_families(
            sales, items, get_top_families(items, n_families)
        )
        write_snapshot(filtered_sales, snapshot_dir, regroup=True)
    quarter_sales = read_period_sales(spark, data_dir, start, end, snapshot_dir)
    return publish(quarter_sales, f"{job_dir}/quarter")


def time_split_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: date = defaults.HISTORY_CUTOFF,
) -> DataFrame:
    """Publish sales before the cutoff as ``train`` and the rest as ``test``, and profile both."""
    job_dir = resolve_output_dir(spark, output_dir, "time_split_profile")
    train, test = split_by_time(read_sales(spark, data_dir), cutoff)
    published = publish_all({"train": train, "test": test}, job_dir)
    return profile_split(union_batches(published.values()), cutoff)


def family_ranking(
    spark: SparkSession, data_dir: str, *, n_families: int = defaults.N_FAMILIES
) -> DataFrame:
    """Rank families by item count, flag the top ``n_families`` and count sales rows per family."""
    items = read_items(spark, data_dir)
    item_counts = read_sales(spark, data_dir).groupBy("item_nbr").count()
    family_counts = (
        filter_known_families(item_counts, items)
        .groupBy("family")
        .agg(F.sum("count").alias("sold"))
    )
    return (
        rank_families(items)
        .join(family_counts, "family", "left")
        .withColumn("is_top", col("family_rank") <= n_families)
        .withColumn("n_sales_rows", coalesce("sold", lit(0)))
        .drop("sold")
    )


def store_family_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct families that a planner can select for each store with sales."""
    series = read_sales(spark, data_dir).select(*defaults.SERIES_KEYS).distinct()
    with_family = join_items(series, read_items(spark, data_dir), ["family"])
    families_by_store = collect_distinct_values(with_family, "family", ["store_nbr"])
    return families_by_store.toDF("store_nbr", "families", "n_families")
