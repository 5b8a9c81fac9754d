"""Preparation of the modeling dataset: the subset of sales used to build models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.defaults import SEED
from shelfcast.operators.cleaning import clean
from shelfcast.operators.filters import filter_region
from shelfcast.operators.lookups import join_and_filter_families
from shelfcast.operators.sampling import sample_by_key


def prepare_dataset(
    sales: DataFrame,
    stores: DataFrame,
    items: DataFrame,
    state: str,
    families: Sequence[str],
    sample_size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return cleaned sales for one state and the given families, with a ``family`` column.

    Sampling happens before the family filter, so the result is usually smaller than
    ``sample_size``.
    """
    region_sales = clean(filter_region(sales, stores, state))
    if sample_size is not None:
        region_sales = sample_by_key(region_sales, sample_size, seed)
    return join_and_filter_families(region_sales, items, families)
