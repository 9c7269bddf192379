"""Tests for curriculum mixing against independently computed targets and demand."""

from collections import Counter
from itertools import cycle
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from tests.llm.texts import (
    WORD_PATTERN,
    read_texts_by_id,
    table,
    with_conflicting_columns,
)
from tests.support.results import rows
from tillhouse.llm import mixing, queries


def make_sizes_df(spark, records):
    return table(spark, records, doc_id=pa.int64(), source=pa.string(), size=pa.int64())


def make_schedules_df(spark, *records):
    return table(spark, records, source=pa.string(), schedule=pa.list_(pa.float64()))


def reference_targets(sizes):
    """Allocate 150% of the total size by weights 3, 1, 2, capping each source at 2x and redistributing the excess."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
            strict=False,
        )
    )
    capped = {}
    while True:
        budget, uncapped = (
            1.5 * sum(sizes.values()) - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        targets = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan):
    sizes, sampled_sizes = Counter(), Counter()
    for source, size, _, _, sampled_words in plan:
        sizes[source] += size
        sampled_sizes[source] += sampled_words
    targets = reference_targets(sizes)
    for source, size, source_size, target, sampled_words in plan:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words in (0, size, 2 * size)
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(size for row_source, size, *_ in plan if row_source == source) / 2
            + 1e-6
        )


def test_query_meets_redistributed_targets_and_sorts_by_position(spark, sample):
    result = queries.curriculum_mix(spark, sample).toArrow()
    sizes = [
        (doc_id, len(WORD_PATTERN.findall(text)))
        for doc_id, text in read_texts_by_id(sample).items()
    ]
    assert rows(result, "doc_id", "size") == sorted(sizes)
    assert_meets_targets(
        rows(result, "source", "size", "source_size", "target", "taken")
    )
    positions = result["first_position"].drop_null().to_pylist()
    assert positions == sorted(positions)


def test_plan_follows_schedules_regardless_of_partitioning(spark):
    rng = Random(0)
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "gap": [3.0, 0.0, 0.0, 3.0],
        "hot": [1.0, 2.0],
    }
    records = [
        (doc_id, rng.choice([*schedules, "hot"]), rng.randint(1, 20))
        for doc_id in range(3000)
    ]
    plan = rows(
        mixing.plan_mix(
            make_sizes_df(spark, records), make_schedules_df(spark, *schedules.items())
        )
    )
    assert plan == rows(
        mixing.plan_mix(
            make_sizes_df(spark, records[::-1]).repartition(7),
            make_schedules_df(spark, *schedules.items()),
        )
    )
    progress = np.linspace(0, 1, 6001)
    for source, schedule in schedules.items():
        weights = np.interp(progress, np.linspace(0, 1, len(schedule)), schedule)
        demand = np.append(0, np.cumsum(weights[1:] + weights[:-1]))
        source_rows = [
            (size, target, positions)
            for _, row_source, size, _, target, positions, _ in plan
            if row_source == source
        ]
        for i in range(0, len(progress), 500):
            cumulative_size = sum(
                size * sum(position <= progress[i] for position in positions)
                for size, _, positions in source_rows
            )
            assert cumulative_size == pytest.approx(
                source_rows[0][1] * demand[i] / demand[-1], abs=10.1
            )


def test_edge_case_rows_are_returned_in_training_order(spark):
    records = [
        (1, None, "a"),
        (2, "", "blank"),
        (3, "x y z", None),
        (4, "w " * 200_000, "Z"),
        (5, "p q", "é"),
    ]
    records += [(doc_id, "same size", "a") for doc_id in range(6, 20)]
    dirty_records = [*records, records[4], (3, None, "b"), (None, "no id", "a")]
    docs = with_conflicting_columns(
        table(
            spark,
            dirty_records,
            doc_id=pa.int64(),
            text=pa.string(),
            source=pa.string(),
        )
    )
    sizes = mixing.compute_document_sizes(docs)
    assert rows(sizes) == [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, source in records
    ]
    plan = mixing.plan_mix(sizes, mixing.assign_schedules_round_robin(sizes))
    plan_table = plan.toArrow()
    assert_meets_targets(
        rows(plan_table, "source", "size", "source_size", "target", "taken")
    )
    ordered = (
        mixing.apply_mix_plan(docs, plan).select("position", "doc_id", "size").collect()
    )
    expected = [
        (position, doc_id, "extra")
        for doc_id, positions in rows(plan_table, "doc_id", "positions")
        for position in positions
    ]
    assert [tuple(row) for row in ordered] == sorted(expected)


def test_zero_weight_sources_and_empty_input_yield_no_samples(spark):
    sizes = make_sizes_df(spark, [(1, "on", 10), (2, "off", 10), (3, "unlisted", 10)])
    schedules = make_schedules_df(spark, ("on", [1.0, 1.0]), ("off", [0.0, 0.0]))
    assert rows(mixing.plan_mix(sizes, schedules), "doc_id", "target", "taken") == [
        (1, 20, 20),
        (2, 0, 0),
        (3, 0, 0),
    ]
    assert rows(mixing.plan_mix(sizes.limit(0), schedules)) == []


@pytest.mark.parametrize(
    "given", [[[1.0]], [[1.0, -1.0]], [[1.0, None]], [[1.0, 1.0], [2.0, 2.0]]]
)
def test_rejects_invalid_schedules(spark, given):
    with pytest.raises(PySparkException, match="needs one schedule"):
        mixing.plan_mix(
            make_sizes_df(spark, [(1, "a", 1)]),
            make_schedules_df(spark, *[("a", schedule) for schedule in given]),
        )
