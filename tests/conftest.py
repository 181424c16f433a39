"""Shared fixtures: one local Spark session and the sample store folders.

The folder holding the sample stores (``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``) comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from metaharvest import session

    scratch = tempfile.mkdtemp(prefix="metaharvest-tests-")
    spark = (
        SparkSession.builder.master("local[*]")
        .appName("metaharvest-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    session.prepare(spark)
    yield spark
    spark.stop()


def store(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sf001():
    return store("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return store("odd")
