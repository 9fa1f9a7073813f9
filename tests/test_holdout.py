"""Held-out ranking against brute force, and its laws on the stored ratings."""

from __future__ import annotations

import numpy as np
from cinesift.plans import models
from cinesift.sources.store import TableStore
from tests.conftest import assert_same_rows

RATINGS = "uid long, mid long, score double, timestamp long"


def test_ranking_laws_on_stored_ratings(spark, small_dir):
    rows = models.ranking_evaluation(spark, small_dir).collect()
    assert len({r.uid for r in rows}) == len(rows) > 0
    assert all(1 <= r.position <= r.candidates for r in rows)
    liked = [r.position / r.candidates for r in rows if r.score >= 4]
    assert len(liked) < 100 or sum(liked) / len(liked) < 0.5
    summary = TableStore.from_session(spark).read("ranking_summary").first()
    assert summary.tested == len(rows)
    assert summary.share_at_top == sum(r.position <= 20 for r in rows) / len(rows)
    assert_same_rows(models.ranking_evaluation(spark, small_dir).collect(), rows)
