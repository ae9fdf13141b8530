"""Replacing days in the result store, and the weekly refresh window."""

import datetime as dt
import tempfile

import pytest

from clicktide.config import Config
from clicktide.sources.store import ResultStore

T = dt.datetime
CFG = Config(min_page_views=2, min_purchases=1)
AT = T(2024, 4, 1, 12, 0, 0)


@pytest.fixture()
def store(spark):
    return ResultStore(spark, tempfile.mkdtemp(prefix="store-"))


def table(store, name, drop=("created_at", "updated_at")):
    df = store.read(name)
    return sorted((tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect()), key=str)


def test_a_large_day_is_written_by_several_tasks(spark, store):
    clicks = spark.range(0, 40_000, 1, 8).selectExpr(
        "date'2024-03-01' AS agg_date", "'mail' AS utm_medium", "sha2(cast(id AS string), 256) AS target_id", "id AS click_count")
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "256k")
    try:
        store.replace_days("click_counts", clicks, [dt.date(2024, 3, 1)], AT)
    finally:
        spark.conf.set(name, before)
    stored = store.read("click_counts")
    assert stored.count() == 40_000
    assert len(stored.inputFiles()) > 1
