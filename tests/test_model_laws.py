"""Laws for the jobs whose output is not fixed row by row: fitted models,
tuning, approximate pairs, random cold-start choices and the feeds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cinesift.functions.columns import java_string_hash
from cinesift.plans import maintenance, models
from cinesift.sources.tables import SourceTables


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return models.train_als(spark, small_dir)


def test_train_als_repeats_with_seed(spark, small_dir, fitted):
    again = models.train_als(spark, small_dir)
    a = {(r["side"], r["id"]): r["features"] for r in fitted.collect()}
    b = {(r["side"], r["id"]): r["features"] for r in again.collect()}
    assert a.keys() == b.keys()
    assert all(max(abs(x - y) for x, y in zip(a[k], b[k])) < 1e-5 for k in a)


def test_tuning_grid(spark, small_dir):
    grid = models.als_tuning(spark, small_dir).collect()
    assert len(grid) == 15 and sum(r["best"] for r in grid) == 1
    assert all(r["rmse"] is not None and math.isfinite(r["rmse"]) and r["rmse"] > 0 for r in grid)
    best = next(r for r in grid if r["best"])
    assert best["rmse"] == min(r["rmse"] for r in grid)


def test_offline_lists(spark, small_dir):
    out = models.offline_als_recs(spark, small_dir)
    catalogue = {r["mid"] for r in SourceTables(spark, small_dir).catalogue.collect()}
    users = out.filter("kind = 'user'").collect()
    assert users and all(r["rid"] in catalogue and r["score"] > 0 for r in users)
    by_user: dict = {}
    for r in users:
        by_user.setdefault(r["id"], []).append((r["rank"], r["score"]))
    for ranked in by_user.values():
        scores = [s for _, s in sorted(ranked)]
        assert len(scores) <= 20 and scores == sorted(scores, reverse=True)
    sims = {(r["id"], r["rid"]): r["score"] for r in out.filter("kind = 'movie'").collect()}
    assert all(0.6 < s <= 1 for s in sims.values())
    assert all(abs(sims[(b, a)] - s) < 1e-6 for (a, b), s in sims.items())


def test_approximate_pairs_against_exact(spark, medium_dir):
    exact = {(r["mid"], r["rid"]) for r in models.item_similarity(spark, medium_dir).collect()}
    approx = models.approx_item_similarity(spark, medium_dir).collect()
    found = {(r["mid"], r["rid"]) for r in approx}
    assert len(found) == len(approx)
    assert found <= exact
    assert len(found) >= 0.9 * len(exact)


def test_register_users_on_stored_accounts(spark, small_dir):
    src = SourceTables(spark, small_dir)
    users = maintenance.register_users(spark, small_dir)
    before = src.user_accounts.count()
    new = users.join(src.user_accounts.select("username").distinct(), "username", "left_anti")
    assert users.count() == before + new.count()
    assert new.filter(F.col("uid") != java_string_hash("username")).count() == 0
    assert new.filter(~F.col("first") | (F.size("pref_genres") != 0)).count() == 0
    assert new.groupBy("username").count().filter("count > 1").count() == 0
