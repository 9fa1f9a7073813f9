"""What jobs leave in the table store, and logs that arrive as several files."""

from __future__ import annotations

import os

import pytest

from cinesift.functions.columns import strict_double, strict_long
from cinesift.operators.realtime import recent_ratings
from cinesift.plans import maintenance, models, realtime
from cinesift.sources.app_log import rating_events_from_log
from cinesift.sources.store import TableStore
from cinesift.sources.tables import SourceTables
from cinesift.streaming import jobs
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def split_log_dir(spark, small_dir, tmp_path_factory):
    """The small tables, with the log as a folder of three files."""
    folder = tmp_path_factory.mktemp("split")
    for name in os.listdir(small_dir):
        if name != "app_log.parquet":
            os.symlink(f"{small_dir}/{name}", folder / name)
    spark.read.parquet(f"{small_dir}/app_log.parquet").repartition(3).write.parquet(str(folder / "app_log.parquet"))
    return str(folder)


def test_streams_read_a_log_of_several_files(spark, split_log_dir):
    payloads = realtime.extract_rating_payloads(spark, split_log_dir).collect()
    assert payloads
    assert_same_rows(jobs.rating_log_filter(spark, split_log_dir).collect(), payloads)
    assert_same_rows(jobs.streaming_recs(spark, split_log_dir).collect(), realtime.replace_user_recs(spark, split_log_dir).collect())


@pytest.mark.parametrize("text", ["7\n", "7\r", "7 ", "\n7"])
def test_numbers_with_a_line_end_are_no_numbers(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(strict_long("t"), strict_double("t")).first()
    assert tuple(row) == (None, None)


def test_repeated_rating_jobs_log_each_request_once(spark, small_dir):
    """The recent-event lists hold the log's events too, in one order with the new ones."""
    maintenance.apply_rating_requests(spark, small_dir)
    before = TableStore.from_session(spark).read("rating_log_appended").count()
    maintenance.rate_to_recs(spark, small_dir)
    store = TableStore.from_session(spark)
    lines = store.read("rating_log_appended")
    assert lines.count() == lines.select("req_id").distinct().count() == before > 0
    log = store.read("app_log")
    assert log.count() == SourceTables(spark, small_dir).app_log.count() + before
    assert_same_rows(store.read("recent_rating_lists").collect(), recent_ratings(rating_events_from_log(log)).collect())


def test_content_answers_are_the_heads_of_the_content_lists(spark, small_dir):
    lists = {}
    for row in models.content_recs(spark, small_dir).collect():
        lists.setdefault(row.mid, []).append((-round(row.sim, 9), row.rid))
    want = set()
    for req in SourceTables(spark, small_dir).requests("same").collect():
        head = sorted(lists.get(req.mid, []))[: 6 if req.num is None else req.num]
        want |= {(req.req_id, rank, rid, -r) for rank, (r, rid) in enumerate(head, 1)}
    got = models.content_recs_requests(spark, small_dir).collect()
    assert want and len(got) == len(want) and {tuple(row) for row in got} == want
