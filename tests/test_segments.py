"""Customer segments against many restarts of a plain k-means, and on few or equal customers."""

from datetime import date, timedelta

import numpy as np

from ledgerloom.operators.segments import segment_customers
from ledgerloom.plans import reports

SCHEMA = "customer_id string, transaction_date date, daily_total double"


def _cost(points, label):
    return sum(((points[label == g] - points[label == g].mean(axis=0)) ** 2).sum() for g in set(label))


def test_segments_are_about_as_tight_as_possible(spark, sf001):
    rows = reports.customer_segments(spark, sf001).toPandas()
    assert list(rows.columns) == ["customer_id", "n_days", "spend", "days_since", "segment"]
    assert sorted(rows["segment"].unique()) == [1, 2, 3, 4, 5]
    means = rows.groupby("segment")["spend"].mean()
    assert means.is_monotonic_decreasing
    points = rows[["n_days", "spend", "days_since"]].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    draw, best = np.random.default_rng(1), np.inf
    for _ in range(60):
        centres = points[draw.choice(len(points), 5, replace=False)]
        for _ in range(40):
            label = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
            centres = np.array([points[label == g].mean(axis=0) if (label == g).any() else centres[g] for g in range(5)])
        best = min(best, _cost(points, label))
    assert _cost(points, rows["segment"].to_numpy()) <= 1.1 * best


def test_few_or_equal_customers(spark):
    day = date(2024, 10, 1)
    rows = [("a", day, 5.0), ("b", day, 5.0), ("c", day, 1.0), ("c", day + timedelta(3), 1.0), ("d", day, float("nan")), ("e", day, None)]
    got = {r["customer_id"]: tuple(r)[1:] for r in segment_customers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"a": (1, 5.0, 3, 1), "b": (1, 5.0, 3, 1), "c": (2, 2.0, 0, 2)}
    assert segment_customers(spark.createDataFrame([], SCHEMA)).count() == 0
