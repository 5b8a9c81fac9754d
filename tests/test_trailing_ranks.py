"""Tests for exact nearest-rank quantiles over a trailing window of days, using synthetic data."""

import math
import random
from datetime import date, timedelta
from fractions import Fraction

from shelfcast.operators.quantiles import rolling_nearest_rank_quantiles
from tests.compare import rows, create_df


def test_bucketed_rolling_quantiles_match_full_sort_reference(spark):
    rng = random.Random(1)
    start_date = date(2017, 1, 1)
    records = [
        (
            1,
            start_date + timedelta(day),
            rng.choice([-1.0, 0.0, rng.gauss(0, 0.05), 1e9 + n]),
        )
        for day in (0, 1, 2, 4, 11)
        for n in range(37)
    ]
    probabilities = {
        "low": Fraction(1, 10),
        "mid": Fraction(3, 5),
        "high": Fraction(9, 10),
    }
    expected = []
    for target_date in (start_date + timedelta(day) for day in range(20)):
        if history := sorted(
            value for _, day, value in records if 1 <= (target_date - day).days <= 3
        ):
            quantiles = [
                history[math.ceil(p * len(history)) - 1] for p in probabilities.values()
            ]
            expected.append((1, target_date, *quantiles))
    residuals_df = create_df(
        spark, "store_nbr bigint, date date, residual double", *records
    )
    assert (
        rows(
            rolling_nearest_rank_quantiles(
                residuals_df, ["store_nbr"], "residual", probabilities, 3
            )
        )
        == expected
    )
