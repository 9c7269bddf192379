"""Curriculum-based data mixing, with source weights that change during training.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The schedule's integral determines the source's share of all tokens. Its cumulative
integral is the source's token demand up to each point, and inverting it gives each document's training position.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import deduplicate_by_key, deduplicate_rows_by_key, stored
from tillhouse.llm.expressions import let, prefix_scan
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import row_number, running_sum, with_running_aggregates

# Three schedules: decreasing, increasing, and peaking at the midpoint. Their mean weights are 3, 1 and 2.
CURRICULUM_SCHEDULES = ((4.5, 3.0, 1.5), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each document's `doc_id`, `source` and `size`: its word count, or a custom token count of `text`.

    Texts are never truncated, and a null text has size 0. Rows with a null `doc_id` are dropped, duplicate ids keep
    the greatest text and source, and other columns are ignored.
    """
    size = F.regexp_count("text", F.lit(_WORD_PATTERN)) if size is None else size
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", "source")
    return stored(
        unique_docs.select(
            "doc_id", "source", F.zeroifnull(size).cast("long").alias("size")
        )
    )


def assign_schedules_round_robin(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = CURRICULUM_SCHEDULES
) -> DataFrame:
    """Return `source` and `schedule`, assigning schedules round-robin to sources sorted by code point, nulls last."""
    sources = sizes.select("source").distinct()
    ranked = with_running_aggregates(
        sources, [], [F.col("source").asc_nulls_last()], place=row_number()
    )
    choices = F.array(
        *[F.lit([float(weight) for weight in schedule]) for schedule in schedules]
    )
    return ranked.select(
        "source",
        choices[((F.col("place") - 1) % len(schedules)).cast("int")].alias("schedule"),
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add each source's `source_size` and token `target`, and each document's `positions` and sampled tokens (`taken`).

    A token budget of `budget` times the corpus size is allocated to sources by weight. Each source is capped at
    `max_epochs` times its size, and the excess is redistributed to the others. Whole documents are sampled epoch by
    epoch, shuffled by `seed` with ties broken by id, so each source ends within half a document of its target. The
    result is deterministic.

    Null is treated as a regular source. Documents of size 0 and sources without a schedule or weight are never
    sampled. An empty corpus gives an empty plan. Multiple schedules for a source, or a negative weight, raise an error.
    """
    sources = stored(_compute_source_weights(sizes, schedules))
    tokens_per_weight = _solve_tokens_per_weight(sources, budget, max_epochs)
    token_cap = (max_epochs * F.col("source_size")).cast("double")
    target = F.when(
        F.col("weight") > 0, F.least(token_cap, tokens_per_weight * F.col("weight"))
    ).otherwise(0.0)
    targets = sources.withColumn("target", target).withColumnRenamed(
        "source", "of_source"
    )

    sampling_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    cumulative_sizes = with_running_aggregates(
        sizes, ["source"], sampling_order, through=running_sum(F.col("size"))
    )
    with_targets = join_dimension(
        cumulative_sizes,
        targets,
        F.col("source").eqNullSafe(F.col("of_source")),
        broadcast=True,
    )
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size")
        + F.col("through")
        - F.col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target"))
    )
    positions = F.transform(
        sampled_midpoints,
        lambda midpoint: _schedule_inverse_cdf(midpoint / F.col("target")),
    )
    plan = with_targets.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )
    return plan.withColumn("taken", F.col("size") * F.size("positions"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row for each time the plan samples a document, globally sorted by `position` and then by id.

    Adds `position`, replacing any existing column of that name. Null and duplicate ids are handled as in
    `compute_document_sizes`.
    """
    unique_docs = deduplicate_rows_by_key(
        docs.drop("position"), "doc_id", "text", "source"
    )
    positions = stored(plan.select("doc_id", F.explode("positions").alias("position")))
    joined = join_dimension(
        unique_docs.select("doc_id", F.struct("*").alias("row")),
        positions,
        "doc_id",
        broadcast=True,
    )
    return joined.select("row.*", "position").orderBy("position", "doc_id")


def _compute_source_weights(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size and schedule, with its cumulative integral (`demand`) and total integral (`weight`)."""
    schedule = F.col("schedule")
    source_schedules = schedules.groupBy(F.col("source").alias("of_source")).agg(
        F.max(schedule.cast("array<double>")).alias("schedule"),
        F.count("*").alias("given"),
    )
    has_valid_weights = F.forall(
        schedule, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    error = F.raise_error(
        "A source needs one schedule of two or more weights, none null, negative or infinite"
    )
    validated = F.when(
        (F.col("given") == 1) & (F.size(schedule) > 1) & has_valid_weights, schedule
    ).otherwise(error)
    areas = F.transform(
        schedule,
        lambda weight, i: F.zeroifnull(F.get(schedule, i - 1) + weight)
        / (2 * (F.size(schedule) - 1)),
    )
    integrated = source_schedules.select(
        "of_source", validated.alias("schedule")
    ).withColumn("demand", prefix_scan(areas, operator.add))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = totals.join(
        integrated, F.col("source").eqNullSafe(F.col("of_source")), "left"
    )
    return joined.drop("of_source").withColumn(
        "weight", F.zeroifnull(F.try_element_at("demand", F.lit(-1)))
    )


def _solve_tokens_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Return the tokens per unit of weight at which the targets sum to the budget, or infinity if it is unreachable."""
    token_cap = max_epochs * F.col("source_size")
    weight = F.col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (token_cap <= tokens_per_weight * weight)
        remaining_tokens, remaining_weight = sources.agg(
            budget * F.sum("source_size")
            - F.sum(F.when(is_capped, token_cap).otherwise(0)),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")).cast("double"),
        ).first()
        if not remaining_weight:
            return float("inf")
        if remaining_tokens / remaining_weight <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = remaining_tokens / remaining_weight


def _schedule_inverse_cdf(quantile: Column) -> Column:
    """Return the training position at which a source's cumulative demand reaches `quantile` (0 to 1) of its target."""
    schedule = F.col("schedule")
    demand = F.col("demand")
    target_demand = quantile * F.col("weight")
    num_steps = F.size(schedule) - 1

    def solve_position(step: Column) -> Column:
        start = schedule[step]
        end = schedule[step + 1]
        residual = (target_demand - demand[step]) * num_steps
        # Solve start * x + (end - start) * x^2 / 2 = residual, in a form that also holds when start == end.
        root = (
            2
            * residual
            / (
                start
                + F.sqrt(
                    F.greatest(start * start + 2 * (end - start) * residual, F.lit(0.0))
                )
            )
        )
        return (step + F.least(root, F.lit(1.0))) / num_steps

    return let(
        F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1,
        solve_position,
    )
