"""Shared fixtures: a session-scoped local SparkSession, a per-test warehouse, and input data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import datasets
from tests.support.builders import AppendableTopic
from tests.support.sessions import create_local_session
from tillhouse.plans.records import TOPICS
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    with create_local_session(tmp_path_factory.mktemp("shared")) as session:
        yield session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def topic(spark: SparkSession, tmp_path: Path) -> AppendableTopic:
    return AppendableTopic(spark, tmp_path / "topic")


@pytest.fixture
def topics(spark: SparkSession, tmp_path: Path) -> dict[str, AppendableTopic]:
    return {name: AppendableTopic(spark, tmp_path / name) for name in TOPICS}


@pytest.fixture(scope="session")
def sample() -> str:
    """Sample dataset with eight weeks of transactions from a small retail chain."""
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_sample() -> str:
    """Sample dataset covering the same weeks as `sample` at one tenth of the volume."""
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Edge-case dataset: a few hundred synthetic rows per table with nulls, ties, duplicates and boundary timestamps."""
    return datasets.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Dataset in which every input table is empty."""
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request: pytest.FixtureRequest) -> str:
    """Input directory, parametrized over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
