"""Bookmarks that track a feed's high-water mark, so that reruns process only new rows."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from shelfcast.sources.published import get_current_version, new_version
from shelfcast.sources.storage import read_text, write_text

BOOKMARK_FILE = "bookmark.json"


class PendingBatch(NamedTuple):
    """Feed rows to apply, with their count and their minimum and maximum sequence number."""

    rows: DataFrame
    n_rows: int
    bounds: tuple[int | None, int | None]


@contextmanager
def unapplied_rows(
    feed: DataFrame, serial: str, path: str
) -> Iterator[PendingBatch | None]:
    """Yield the rows after the bookmark at ``path``, or None, and advance it on success.

    The bookmark stores the highest ``serial`` value and the row count up to it. If that count has
    changed because a row arrived late with a lower sequence number, the whole feed is replayed.
    Applying rows must therefore be idempotent, which recovery from an interrupted run also needs.
    """
    spark = feed.sparkSession
    high_water_mark = 0
    n_applied = 0
    if current_version_dir := get_current_version(spark, path):
        high_water_mark, n_applied = json.loads(
            read_text(spark, f"{current_version_dir}/{BOOKMARK_FILE}")
        )
    is_old = col(serial) <= high_water_mark
    new_serial = when(~is_old, col(serial))
    n_rows, n_old, n_new, (min_serial, max_serial), new_bounds = feed.agg(
        count("*"),
        count_if(is_old),
        count(new_serial),
        struct(F.min(serial), F.max(serial)),
        struct(F.min(new_serial), F.max(new_serial)),
    ).first()
    if n_rows == 0 or n_rows == n_old == n_applied:
        yield None
        return
    if n_old == n_applied:
        yield PendingBatch(feed.filter(~is_old), n_new, tuple(new_bounds))
    else:
        yield PendingBatch(feed, n_rows, (min_serial, max_serial))
    with new_version(spark, path) as new_version_dir:
        write_text(
            spark,
            f"{new_version_dir}/{BOOKMARK_FILE}",
            json.dumps([max_serial, n_rows]),
        )
