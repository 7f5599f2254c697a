"""Shared fixtures for the Spark session and source datasets."""

from __future__ import annotations

import pytest

from tallyhouse.session import build_session
from tests.banks import TINY_BANK, generate_dirty_bank, write_bank_parquet
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny plans, too short-lived to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tiny(tmp_path_factory) -> str:
    """A bank dataset small enough to compute expected results by hand."""
    return write_bank_parquet(tmp_path_factory.mktemp("tiny"), TINY_BANK)


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """A bank dataset with nulls, duplicates, skewed keys and edge-case values throughout."""
    return write_bank_parquet(tmp_path_factory.mktemp("messy"), generate_dirty_bank())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """A bank dataset in which every table is empty."""
    return write_bank_parquet(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def generated() -> str:
    """The shared dataset, at a scale factor large enough to train models on."""
    return data_folder("sf0.01")
