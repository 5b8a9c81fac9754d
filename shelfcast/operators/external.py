"""Features from outside a series' own sales: holidays, oil, store traffic and promotions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    create_map,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    struct,
    when,
)

from shelfcast.defaults import SERIES_KEYS
from shelfcast.functions.dates import week_start
from shelfcast.functions.sales import demand
from shelfcast.operators.lookups import join_stores
from shelfcast.operators.series import date_ordered_window
from shelfcast.sources.storage import materialize


def build_holiday_features(
    sales: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """For each store and date of ``sales``: ``is_holiday`` and the days to the nearest holidays.

    National holidays apply everywhere, others where their place is exactly the store's state or
    city. Moved holidays do not apply. The result has at most stores x dates rows and is stored,
    so that joining it back to a large table is a broadcast whenever its size allows.
    """
    store_days = sales.select("store_nbr", "date").distinct()
    located = join_stores(
        store_days.select("store_nbr").distinct(), stores, ["state", "city"]
    )
    scopes = create_map(
        lit("national"), lit(""), lit("state"), "state", lit("city"), "city"
    )
    kept = holidays.filter(~col("moved").eqNullSafe(True)).select(
        "date",
        "reach",
        when(col("reach") == "national", "").otherwise(col("place")).alias("place"),
    )
    applying = (
        located.select("store_nbr", explode(scopes).alias("reach", "place"))
        .join(kept.distinct(), ["reach", "place"])
        .select("store_nbr", "date", col("date").alias("holiday"))
    )
    latest = F.max("holiday").over(date_ordered_window(["store_nbr"]))
    earliest = F.min("holiday").over(
        Window.partitionBy("store_nbr").orderBy(desc("date"))
    )
    distances = (
        store_days.unionByName(applying, allowMissingColumns=True)
        .withColumns({"latest": latest, "earliest": earliest})
        .filter(col("holiday").isNull())
        .select(
            "store_nbr",
            "date",
            col("latest").eqNullSafe(col("date")).alias("is_holiday"),
            datediff("date", "latest").alias("days_since_holiday"),
            datediff("earliest", "date").alias("days_to_holiday"),
        )
    )
    return materialize(distances)


def add_oil_price(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the last ``oil_price`` known before each row's date, and its ``price_date``.

    The as-of match is made once per distinct date. That table is bounded by the calendar, so it
    is broadcast and ``df`` is not shuffled.
    """
    quote = struct(col("date").alias("price_date"), col("price").alias("oil_price"))
    known_from = oil.dropna(subset="price").select(
        date_add("date", 1).alias("date"), quote.alias("quote")
    )
    by_date = (
        df.select("date")
        .distinct()
        .unionByName(known_from, allowMissingColumns=True)
        .withColumn("latest", F.max("quote").over(date_ordered_window([])))
        .filter(col("quote").isNull())
        .select("date", "latest.*")
    )
    return df.join(broadcast(by_date), "date", "left").select(
        *df.columns, "price_date", "oil_price"
    )


def add_store_traffic(df: DataFrame, traffic: DataFrame) -> DataFrame:
    """Add the ``receipts`` of each row's store and ``week_start``, and those of the week before."""
    weeks = traffic.select("store_nbr", "week_start", "receipts").distinct()
    following = weeks.select(
        "store_nbr",
        date_add("week_start", 7).alias("week_start"),
        col("receipts").alias("prev_receipts"),
    )
    on = ["store_nbr", "week_start"]
    joined = df.join(weeks, on, "left").join(following, on, "left")
    return joined.select(*df.columns, "receipts", "prev_receipts")


def compute_weekly_promo_share(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Per series and week, the share of its days on promotion, and that of the week before."""
    weekday_bit = expr("shiftleft(1, weekday(date))")

    def count_days(bits: Column) -> Column:
        return bit_count(bit_or(bits)).cast("bigint")

    n_days = count_days(weekday_bit)
    promo_days = count_days(when(col("onpromotion"), weekday_bit).otherwise(0))
    weeks = sales.groupBy(*keys, week_start("date").alias("week_start")).agg(
        n_days.alias("n_days"),
        promo_days.alias("promo_days"),
        (promo_days / n_days).alias("promo_share"),
        F.sum(demand()).alias("units"),
    )
    ordered = Window.partitionBy(*keys).orderBy("week_start")
    follows_directly = datediff("week_start", lag("week_start").over(ordered)) == 7
    previous = when(follows_directly, lag("promo_share").over(ordered))
    return weeks.withColumn("prev_promo_share", previous)
