"""Invariants that tie the results together on the sf0.1 tables (which contain bots)."""

import os

import pytest
from clicktide.plans import jobs
from clicktide.sources.tables import web_events


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return web_events(spark, os.path.join(data_dir, "sf0.1"))


def test_threshold_sweep_is_monotone(spark, data_dir):
    rows = {(r[0], r[1]): (r[2], r[3]) for r in jobs.bot_threshold_sweep(spark, os.path.join(data_dir, "sf0.1"))
            .collect()}
    for (p, q), (days, n) in rows.items():
        for (p2, q2), (days2, n2) in rows.items():
            if p2 >= p and q2 >= q:
                assert days2 <= days and n2 <= n
