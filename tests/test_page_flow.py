"""Page flow over a session that dominates the data, split over many partitions."""

import datetime as dt
import random
from collections import Counter

import pytest

from clicktide.operators import behaviour as BH
from tests.fixtures import ev, events_frame


def brute_force(rows):
    """Moves counted directly from the rules, in plain Python."""
    views = {}
    for r in rows:
        if r[4] == "PAGE_VIEW" and r[2] is not None and r[10] is not None:
            views[(r[2], r[0])] = r
    by_session = {}
    for (session, _), r in views.items():
        by_session.setdefault(session, []).append(r)
    moves = Counter()
    for session_rows in by_session.values():
        session_rows.sort(key=lambda r: (r[10], r[0]))
        for a, b in zip(session_rows, session_rows[1:]):
            moves[(a[10].date(), a[5], b[5])] += 1
    return moves


@pytest.mark.parametrize("partitions", [1, 7, 16])
def test_hot_session_split_over_partitions(spark, partitions):
    # Made-up sessions: one holds most views and crosses midnight.
    rnd = random.Random(5)
    start = dt.datetime(2024, 8, 1, 23, 0, 0)
    pages = ["/a", "/b", "/c", None]
    rows = []
    # One session holds most views and crosses midnight; some views repeat (read twice).
    for i in range(3000):
        r = ev(f"h{i:05d}", start + dt.timedelta(seconds=rnd.randint(0, 7200)), "1.1.1.1", "PAGE_VIEW", "ad",
               session="hot", uri=rnd.choice(pages))
        rows.append(r)
        if i % 97 == 0:
            rows.append(r)
    for s in range(40):
        for i in range(rnd.randint(1, 6)):
            rows.append(ev(f"s{s}-{i}", start + dt.timedelta(seconds=rnd.randint(0, 600)), "2.2.2.2", "PAGE_VIEW",
                           None, session=f"s{s}", uri=rnd.choice(pages)))
    rows.append(ev("x", start, "3.3.3.3", "CLICK", None, session="hot", uri="/z"))
    frame = events_frame(spark, rows)
    got = {(r[0], r[1], r[2]): r[3] for r in BH.page_flow_transitions(frame, partitions).collect()}
    assert got == dict(brute_force(rows))
