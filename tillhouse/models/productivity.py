"""Market-adjusted seller productivity: orders are modelled as a seller factor times a market level.

A market is one region on one day. Levels and factors are estimated by iterative proportional fitting:
each is updated in turn so that the modelled order totals match the observed totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import cached, materialize, get_shuffle_partitions

_MARKET_KEYS = ["region_id", "event_date"]


def fit_seller_factors(sales: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each seller's order count, market count and factor after `num_iterations` updates, starting from 1.

    Sales are scanned once and aggregated to one row per seller and market, partitioned by seller. As long
    as the market levels are small enough to broadcast, each iteration shuffles only their partial sums.
    """
    orders_by_seller = (
        sales.dropna(subset=["event_date"])
        .groupBy("employee_id", *_MARKET_KEYS)
        .agg(F.count("*").alias("orders"))
        .repartition(get_shuffle_partitions(sales.sparkSession), "employee_id")
        .sortWithinPartitions("employee_id")
    )
    # Unlike a checkpoint, a cache preserves partitioning and sort order.
    with cached(orders_by_seller) as seller_markets:
        levels = _update_market_levels(seller_markets.withColumn("factor", F.lit(1.0)))
        maybe_broadcast = broadcast_if_small(levels)
        for _ in range(num_iterations - 1):
            factors = _update_seller_factors(seller_markets, maybe_broadcast(levels))
            levels = _update_market_levels(
                seller_markets.join(factors.hint("merge"), "employee_id")
            )
        return materialize(
            _update_seller_factors(seller_markets, maybe_broadcast(levels))
        )


def _update_seller_factors(seller_markets: DataFrame, levels: DataFrame) -> DataFrame:
    return (
        seller_markets.join(levels, _MARKET_KEYS)
        .groupBy("employee_id")
        .agg(
            F.sum("orders").alias("total_orders"),
            F.count("*").alias("markets"),
            (F.sum("orders") / F.sum("level")).alias("factor"),
        )
    )


def _update_market_levels(orders_with_factors: DataFrame) -> DataFrame:
    return materialize(
        orders_with_factors.groupBy(*_MARKET_KEYS).agg(
            (F.sum("orders") / F.sum("factor")).alias("level")
        )
    )
