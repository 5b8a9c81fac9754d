"""Repeatable samples of an exact size.

Every row gets a draw between 0 and 1 from a seeded hash, and the sample is the rows with the lowest
draws. So it does not depend on how the input is ordered or split, nor on tasks being retried. Rows
that are equal in ``key`` must be copies of each other.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    md5,
    sequence,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from shelfcast.defaults import SAMPLE_SIZE, SEED
from shelfcast.operators.columns import with_costly_column
from shelfcast.sources.storage import materialize

# The copies of one row are generated in chunks of this size, which are spread over tasks.
COPIES_PER_CHUNK = 100_000

# The most distinct rows that `sample_rows` puts in order around one drawn place.
MOST_KEYS_PER_BLOCK = 1_024

# Low draws are counted in this many bands, of which only the one that fills the sample is sorted.
N_BANDS = 1_000


def sample_rows(
    df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Draw ``n`` rows, or all if there are no more. Each copy of a row is drawn on its own.

    Copies can only be told apart by counting them. To spare a shuffle of every key, rows are
    counted per block of neighbouring whole-number keys, and what is drawn is a place in a block.
    Only the drawn blocks are then put in order to see which row stands there.
    """
    n_rows = df.count()
    if n_rows <= n:
        return df
    keys_per_block = min(math.isqrt(n_rows // max(n, 1)), MOST_KEYS_PER_BLOCK)
    blocked = df.withColumn("block", expr(f"`{key}` div {keys_per_block}"))
    places = _explode_copies(blocked.groupBy("block").agg(count("*").alias("copies")))
    draw = shiftrightunsigned(xxhash64(lit(seed), "block", "copy_no"), 12) / 2**52
    draws = places.select("block", col("copy_no").alias("place"), draw.alias("draw"))
    drawn = materialize(_take_lowest_random_keys(draws, ["block", "place"], n, n_rows))
    copies = col("copies")
    last_place = col("last_place")
    return (
        blocked.join(drawn, "block", "semi")
        .groupBy(*blocked.columns)
        .agg(count("*").alias("copies"))
        .withColumn(
            "last_place", F.sum(copies).over(Window.partitionBy("block").orderBy(key))
        )
        .join(drawn, "block")
        .filter(col("place").between(last_place - copies + 1, last_place))
        .select(*df.columns)
    )


def sample_by_key(
    df: DataFrame, n: int = SAMPLE_SIZE, seed: int = SEED, key: str = "id"
) -> DataFrame:
    """Draw the ``n`` rows that come first by the hexadecimal MD5 of ``<seed>:<key>``.

    Any tool can draw this sample again. The copies of a row share one draw.
    """
    n_rows = df.count()
    if n_rows <= n:
        return df
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    draw = conv(substring("digest", 1, 13), 16, 10).cast("bigint") / 16**13
    draws = with_costly_column(df, "digest", digest).withColumn("draw", draw)
    return _take_lowest_random_keys(draws, ["digest", key], n, n_rows).drop("digest")


def _take_lowest_random_keys(
    draws: DataFrame, ties: Sequence[str], n: int, n_rows: int
) -> DataFrame:
    """The ``n`` of ``n_rows`` rows with the lowest ``draw``, less that column.

    Little more than ``n`` candidates are set aside, by a bound that nearly always admits enough
    rows and is raised until it does.
    """
    if n <= 0:
        return draws.limit(0).drop("draw")
    bound = (n + 10 * math.sqrt(n) + 10) / n_rows
    while True:
        candidates = materialize(draws.filter(col("draw") < bound))
        band = floor(col("draw") / bound * N_BANDS)
        sizes = dict(candidates.groupBy(band).count().collect())
        if bound >= 1 or sum(sizes.values()) >= n:
            break
        bound *= 2
    missing = n
    for last_band in sorted(sizes):
        if sizes[last_band] >= missing:
            break
        missing -= sizes[last_band]
    copies = col("copies")
    before = F.sum(copies).over(Window.orderBy("draw", *ties)) - copies
    remainder = (
        candidates.filter(band == last_band)
        .groupBy(*draws.columns)
        .agg(count("*").alias("copies"))
        .withColumn("copies", least(copies, missing - before))
        .filter(copies > 0)
    )
    whole_bands = candidates.filter(band < last_band)
    return whole_bands.unionByName(
        _explode_copies(remainder).select(*draws.columns)
    ).drop("draw")


def _explode_copies(counted: DataFrame) -> DataFrame:
    """Repeat every row ``copies`` times, numbered from 1 in ``copy_no``."""
    copies = col("copies")
    first = col("first_copy")
    chunk = lit(COPIES_PER_CHUNK)
    later_chunks = (
        counted.filter(copies > chunk)
        .withColumn("first_copy", explode(sequence(chunk + 1, copies, chunk)))
        .repartition(counted.sparkSession.sparkContext.defaultParallelism, first)
    )
    chunks = counted.withColumn("first_copy", lit(1)).unionByName(later_chunks)
    numbers = sequence(first, least(first + chunk - 1, copies))
    return chunks.withColumn("copy_no", explode(numbers))
