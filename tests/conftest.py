"""Shared fixtures: one local Spark session and helpers to build small raw tables."""

from __future__ import annotations

import json
import os
import sys
from datetime import datetime

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidemark.session import build_session
from tidemark.sources.tables import RAW_ENVELOPE_SCHEMA


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("tidemark-tests", master="local[4]",
                      conf={"spark.sql.shuffle.partitions": "4",
                            "spark.default.parallelism": "4"})
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def envelope(spark, rows, topic="t"):
    """Raw envelope rows from (payload dict or text, partition, offset, loaded_at)."""
    data = []
    for payload, partition, offset, loaded in rows:
        value = payload if isinstance(payload, str) else json.dumps(payload)
        data.append(("", value, topic, partition, offset, ts(loaded)))
    return spark.createDataFrame(data, RAW_ENVELOPE_SCHEMA)


def write_tables(spark, folder, tables: dict):
    """Write DataFrames as <folder>/<name>.parquet so jobs can read them by name."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
