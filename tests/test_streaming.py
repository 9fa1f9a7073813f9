"""Streaming jobs equal their batch form under any batch split and a restart.

The log rows here are made up for the test: a few users rating movies, with
late lines (older payload time arriving later), a re-rating, a line shipped
twice, a malformed payload and non-rating lines.
"""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from cinesift.operators import realtime
from cinesift.sources.app_log import extract_rating_payloads, rating_events_from_log
from cinesift.sources.store import store_root
from cinesift.operators.list_history import newest_as_of
from cinesift.streaming.jobs import count_live, publish_lists, run_stream_recs
from cinesift.streaming.log_filter import run_log_filter
from cinesift.streaming.recommender import OUTPUT_SCHEMA, StreamRecsWriter, current_stream_recs, snapshot_similar_movies
from tests.conftest import assert_same_rows

REC = "array<struct<rid:bigint,r:double>>"
MARK = "MOVIE_RATING_PREFIX:"


def made_up_log(spark):
    rows = []
    pos = 0
    events = [
        (1, 10, 5.0, 100), (1, 11, 4.0, 110), (2, 10, 2.0, 105), (1, 12, 3.0, 90),
        (3, 13, 4.5, 120), (2, 11, 5.0, 130), (1, 10, 1.0, 140), (3, 10, 3.0, 80),
        (4, 99, 4.0, 150), (2, 12, 4.0, 160),
    ]
    for uid, mid, score, ts in events:
        rows.append((pos, f"INFO : {MARK}{uid}|{mid}|{score}|{ts}"))
        pos += 1
        rows.append((pos, "DEBUG : request served"))
        pos += 1
    rows.append((pos, f"INFO : {MARK}2|12|4.0|160"))  # shipped twice
    rows.append((pos + 1, f"INFO : {MARK}2|x|4.0|161"))  # malformed
    return spark.createDataFrame(rows, "pos bigint, line string").withColumn(
        "logged_at", F.timestamp_seconds(F.col("pos") + 1000)
    ).select("pos", "logged_at", "line")


def tables(spark):
    recs = spark.createDataFrame(
        [
            (10, [(11, 0.9), (12, 0.8), (13, 0.7), (14, 0.65)]),
            (11, [(10, 0.9), (12, 0.75), (15, 0.7)]),
            (12, [(10, 0.8), (11, 0.75), (16, 0.95)]),
            (13, [(10, 0.7), (14, 0.9)]),
        ],
        f"mid bigint, recs {REC}",
    )
    ratings = spark.createDataFrame([(1, 14, 4.0, 1), (3, 14, 2.0, 1)], "uid bigint, mid bigint, score double, timestamp bigint")
    current = spark.createDataFrame([(1, [(99, 1.0)]), (5, [(98, 2.0)]), (5, [(97, 1.0)])], f"uid bigint, recs {REC}")
    return recs, ratings, current


def stage(log, folder, parts):
    for i in range(parts):
        log.filter(F.col("pos") % parts == i).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch(spark):
    return f"{store_root(spark)}/_test/{uuid.uuid4().hex}"


def batch_answer(log, recs, ratings, current):
    _, _, _, fresh = realtime.refresh_user_recs(rating_events_from_log(log), ratings, recs)
    return realtime.replace_user_recs(current, fresh)


def test_log_filter_equals_batch(spark, scratch):
    log = made_up_log(spark)
    stage(log, f"{scratch}/log", 3)
    out = run_log_filter(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ckpt")
    assert_same_rows(out.collect(), extract_rating_payloads(log).collect())


@pytest.mark.parametrize("parts", [1, 4])
def test_stream_equals_batch_for_any_split(spark, scratch, parts):
    log = made_up_log(spark)
    recs, ratings, current = tables(spark)
    stage(log, f"{scratch}/log", parts)
    final, (payloads, dropped) = run_stream_recs(
        spark, f"{scratch}/log", ratings, recs, current, f"{scratch}/work", max_files_per_trigger=1
    )
    assert_same_rows(final.collect(), batch_answer(log, recs, ratings, current).collect())
    assert (payloads, dropped) == (12, 1)


def test_compacted_seen_events_change_nothing(spark, scratch):
    log = made_up_log(spark)
    recs, ratings, current = tables(spark)
    stage(log, f"{scratch}/log", 5)
    final, _ = run_stream_recs(
        spark, f"{scratch}/log", ratings, recs, current, f"{scratch}/work", max_files_per_trigger=1, compact_every=2
    )
    assert_same_rows(final.collect(), batch_answer(log, recs, ratings, current).collect())


def test_a_stream_stopped_with_a_backlog_resumes(spark, scratch):
    log = made_up_log(spark)
    recs, ratings, current = tables(spark)
    stage(log, f"{scratch}/log", 6)
    args = (spark, f"{scratch}/log", ratings, recs, current, f"{scratch}/work")
    _, (seen, _) = run_stream_recs(*args, max_files_per_trigger=1, stop_after=1)
    assert seen < 12
    final, _ = run_stream_recs(*args, max_files_per_trigger=1)
    assert_same_rows(final.collect(), batch_answer(log, recs, ratings, current).collect())


def test_a_replayed_batch_changes_nothing(spark, scratch):
    recs, ratings, current = tables(spark)
    writer = StreamRecsWriter(spark, f"{scratch}/out", ratings, *snapshot_similar_movies(recs, f"{scratch}/similar"))
    assert_same_rows(current_stream_recs(spark, current, f"{scratch}/out").collect(), current.collect())
    batch = spark.createDataFrame([(1, "new", 0, 10, 5.0, 100, 0), (1, "recent", 0, 10, 5.0, 100, 1)], OUTPUT_SCHEMA)
    writer(batch, 0)
    once = current_stream_recs(spark, current, f"{scratch}/out").collect()
    assert {r.rid for row in once if row.uid == 1 for r in row.recs} == {11, 12, 13}
    writer(batch, 0)
    assert_same_rows(current_stream_recs(spark, current, f"{scratch}/out").collect(), once)


def test_stream_restart_keeps_state(spark, scratch):
    log = made_up_log(spark)
    recs, ratings, current = tables(spark)
    first = log.filter(F.col("pos") < 9)
    rest = log.filter(F.col("pos") >= 9)
    stage(first, f"{scratch}/log", 2)
    run_stream_recs(spark, f"{scratch}/log", ratings, recs, current, f"{scratch}/work", max_files_per_trigger=1)
    stage(rest, f"{scratch}/log", 2)
    final, _ = run_stream_recs(spark, f"{scratch}/log", ratings, recs, current, f"{scratch}/work", max_files_per_trigger=1)
    assert_same_rows(final.collect(), batch_answer(log, recs, ratings, current).collect())


def lists_by_prefix(log, recs, ratings, current, positions):
    """For the events at some positions, the user's list had the log ended there."""
    out = []
    for event in rating_events_from_log(log).where(F.col("pos").isin(positions)).collect():
        answer = batch_answer(log.where(F.col("pos") <= event.pos), recs, ratings, current.limit(0)).where(F.col("uid") == event.uid)
        out += [(event.pos, event.uid, row.recs) for row in answer.collect()]
    return out


def test_published_lists_equal_shortened_logs(spark, scratch):
    """Also when the log's end is read first, in a second run that resumes the first."""
    log = made_up_log(spark)
    recs, ratings, current = tables(spark)
    log.coalesce(1).write.parquet(f"{scratch}/whole")
    lists, counts = publish_lists(spark, f"{scratch}/whole", ratings, recs, f"{scratch}/once")
    want = lists.collect()
    assert (len(want), counts) == (11, (12, 1))
    late = [6, 12]  # a late line and a re-rating
    assert_same_rows([row for row in want if row.pos in late], lists_by_prefix(log, recs, ratings, current, late))
    stage(log.where("pos > 12"), f"{scratch}/parts", 2)
    publish_lists(spark, f"{scratch}/parts", ratings, recs, f"{scratch}/work", max_files_per_trigger=1)
    stage(log.where("pos <= 12"), f"{scratch}/parts", 3)
    lists, _ = publish_lists(spark, f"{scratch}/parts", ratings, recs, f"{scratch}/work", max_files_per_trigger=1)
    assert_same_rows(lists.collect(), want)


def test_position_ranges_change_nothing(spark):
    rows = [(pos, pos % 3 % 2, pos * 7 % 11, float(pos % 5), pos * 31 % 50) for pos in range(90)]
    events = spark.createDataFrame(rows, "pos long, uid long, mid long, score double, timestamp long").withColumn("since", F.col("uid") * 40)
    want = []
    for pos, uid, *_ in rows:
        if pos >= uid * 40:
            newest = sorted((r for r in rows if r[1] == uid and r[0] <= pos), key=lambda r: (-r[4], -r[0]))[:4]
            want.append((pos, uid, newest[0][2], [(r[2], r[3]) for r in newest]))
    for width in (1, 7, 1 << 20):
        got = newest_as_of(events, use=4, range_positions=width).collect()
        assert sorted((r.pos, r.uid, r.mid, [tuple(e) for e in r.recent]) for r in got) == want


def test_live_counts_in_any_order(spark, scratch):
    """A re-rating changes no count, and a pair new to the store counts in its earliest month."""
    log = made_up_log(spark)
    ratings = spark.createDataFrame([(1, 10, 3.0, 1), (1, 10, 2.0, 2), (9, 10, 4.0, 3_000_000)], "uid long, mid long, score double, timestamp long")
    stage(log.where("pos > 12"), f"{scratch}/log", 2)
    count_live(spark, f"{scratch}/log", ratings, f"{scratch}/work", max_files_per_trigger=1)
    stage(log.where("pos <= 12"), f"{scratch}/log", 3)
    months, _ = count_live(spark, f"{scratch}/log", ratings, f"{scratch}/work", max_files_per_trigger=1)
    got = {(row.mid, row.yearmonth): (row["count"], row.total) for row in months.collect()}
    # User 1's two stored ratings of movie 10 now have the score 1.0.
    assert got.pop((10, None)) == (0, -3.0)
    assert got == {
        (10, 197001): (4, 3.0 + 2.0 + 2.0 + 3.0), (10, 197002): (1, 4.0), (11, 197001): (2, 9.0),
        (12, 197001): (2, 7.0), (13, 197001): (1, 4.5), (99, 197001): (1, 4.0),
    }
