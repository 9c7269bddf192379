"""Tests for seller segmentation and productivity factors."""

from itertools import product

import numpy as np
import pytest

from tests.support.builders import frame, jan_date
from tests.support.results import (
    assert_same_table,
    column,
    query_duckdb,
    from_spark,
    rows,
)
from tillhouse.models.productivity import fit_seller_factors
from tillhouse.models.segments import segment_sellers
from tillhouse.queries import estimates

SALES = "employee_id bigint, amount bigint, quantity int"


def get_scaled_features_and_labels(segments):
    values = np.array(
        rows(segments, "total_orders", "avg_amount", "avg_quantity", "segment")
    )
    log_features = np.log1p(values[:, :3])
    return (log_features - log_features.mean(axis=0)) / np.where(
        np.ptp(log_features, axis=0), log_features.std(axis=0), np.inf
    ), values[:, 3]


def squared_centroid_distances(points, labels):
    """Return the squared point-to-centroid distances and the column index of each point's assigned cluster."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2), assignments


def compute_inertia(points, labels):
    distances, assignments = squared_centroid_distances(points, labels)
    return distances[np.arange(len(points)), assignments].sum()


def min_inertia_over_restarts(points):
    rng, inertias = np.random.default_rng(0), []
    for _ in range(200):
        labels = (
            ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for _ in range(20):
            labels = squared_centroid_distances(points, labels)[0].argmin(axis=1)
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize("dataset", ["sample", "tiny_sample", "awkward"])
def test_segmentation_has_low_inertia_and_assigns_nearest_centroid(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    segments = from_spark(estimates.seller_segments(spark, data_dir))
    assert_same_table(
        segments.drop(["segment"]),
        query_duckdb(data_dir, estimates.SELLER_MEASURES_SQL),
    )
    points, labels = get_scaled_features_and_labels(segments)
    distances, assignments = squared_centroid_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.99
    assert compute_inertia(points, labels) <= 1.05 * min_inertia_over_restarts(points)


def test_segmentation_is_globally_optimal_for_small_input(spark):
    sales = [
        (seller, amount, -seller % 4)
        for seller, amount in enumerate([0, 3, 40, 45, 900, 10**12])
    ]
    points, labels = get_scaled_features_and_labels(
        segment_sellers(frame(spark, SALES, *sales))
    )
    min_inertia = min(
        compute_inertia(points, np.array(candidate))
        for candidate in product(range(4), repeat=len(sales))
    )
    assert compute_inertia(points, labels) == pytest.approx(min_inertia)


def test_extreme_outliers_get_separate_segments(spark):
    amounts = [100] * 9_990 + [101] * 10 + [150] * 40 + [200_000]
    sales = frame(
        spark, SALES, *[(seller, amount, 1) for seller, amount in enumerate(amounts)]
    )
    assert compute_inertia(
        *get_scaled_features_and_labels(segment_sellers(sales))
    ) == pytest.approx(0, abs=1e-9)


def test_warns_when_segmentation_does_not_converge(spark):
    sales = frame(
        spark, SALES, *[(seller, seller**2, seller % 37) for seller in range(400)]
    )
    with pytest.warns(RuntimeWarning, match="not settled after 1 steps"):
        segment_sellers(sales, max_steps=1)


@pytest.mark.parametrize("sellers", [0, 1, 7])
def test_identical_sellers_share_one_segment(spark, sellers):
    identical_sales = frame(
        spark, SALES, *[(seller, 10, -(2**31)) for seller in range(sellers)]
    )
    assert column(segment_sellers(identical_sales), "segment") == [0] * sellers


def test_seller_factors_control_for_market_volume(spark):
    # Seller 1 matches seller 2's order count on a low-volume day, and seller 3 matches it on a high-volume day.
    sales = [
        (1, 1, jan_date(1)),
        (2, 1, jan_date(1)),
        *[(2, 1, jan_date(2)), (3, 1, jan_date(2))] * 5,
        (4, 1, None),
    ]
    factors_df = fit_seller_factors(
        frame(spark, "employee_id bigint, region_id int, event_date date", *sales)
    )
    assert rows(factors_df, "employee_id", "total_orders", "markets") == [
        (1, 1, 1),
        (2, 6, 2),
        (3, 5, 1),
    ]
    factors = column(factors_df, "factor")
    assert factors[0] == pytest.approx(factors[-1], rel=0.01)
