"""Hand-computed cases for thresholds, formulas and odd input rows.

All rows here are small inputs built by the tests themselves.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cinesift.functions.columns import java_string_hash, strict_double, strict_long, tokenize, utc_yearmonth
from cinesift.operators import catalog, maintenance, realtime, stats
from cinesift.sources.app_log import extract_rating_payloads, parse_rating_events
from cinesift.sources.loader_files import allowlist_ids, parse_movie_lines, parse_rating_lines, parse_tag_lines

REC = "array<struct<rid:bigint,r:double>>"


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_movie_lines_validity_and_duplicates(spark):
    ok = "7^Harbour Lights (1995)^A keeper finds a map.^101 minutes^August 26, 1997^1995^English ^Drama|Science Fiction ^A. One|B. Two^C. Three"
    padded = " 7 ^Harbour Lights (1995)^A keeper finds a map.^101 minutes^August 26, 1997^1995^English^Drama|Science Fiction^A. One|B. Two^C. Three"
    other = "7^Another^x^1 minutes^^^^^^"
    bad = ["", "8^too^few", "9x^a^b^c^d^e^f^g^h^i", "10^a^b^c^d^e^f^g^h^i^j", "\t11^a^b^c^d^e^f^g^h^i"]
    movies, quarantine = parse_movie_lines(lines(spark, ok, ok, padded, other, *bad))
    rows = movies.collect()
    assert len(rows) == 1 and rows[0]["mid"] == 7
    # "7^Another..." sorts before "7^Harbour..." by code point, so it wins.
    assert rows[0]["name"] == "Another" and rows[0]["genres"] == ""
    assert quarantine.count() == len(bad)
    assert all(r["reason"] for r in quarantine.collect())


def test_rating_lines_law_and_odd_rows(spark):
    texts = ["3,7,2.5,1260759144", " 3 , 7 ,2.5, 1260759144 ", "3,7,2.5,1260759144", "3,7,NaN,1", "3,7,4,5,1", "3,7,2.5", "", "3,7,7.5,1", "3,7,inf,1"]
    ratings, quarantine = parse_rating_lines(lines(spark, *texts))
    assert ratings.count() + quarantine.count() == len(texts)
    assert sorted(r["score"] for r in ratings.collect()) == [2.5, 2.5, 2.5, 7.5]


def test_tag_lines_keep_text(spark):
    texts = ["3,7, Slow Burn ,1260759200", "3,7,,1", "3,7,classic, slow,1", "u3,7,x,1", "3,7,x"]
    tags, quarantine = parse_tag_lines(lines(spark, *texts))
    assert sorted(r["tag"] for r in tags.collect()) == ["", "Slow Burn"]
    assert quarantine.count() == 3


def test_strict_numbers(spark):
    df = spark.createDataFrame([("12",), ("-4",), ("1e3",), ("NaN",), (" 5",), ("99999999999999999999",), ("3.",)], "s string")
    got = df.select(strict_long("s").alias("l"), strict_double("s").alias("d")).collect()
    assert [r["l"] for r in got] == [12, -4, None, None, None, None, None]
    assert [r["d"] for r in got] == [12.0, -4.0, None, None, None, 1e20, 3.0]


def test_java_string_hash_examples(spark):
    df = spark.createDataFrame([("abc",), ("polygenelubricants",), ("",)], "s string")
    assert [r[0] for r in df.select(java_string_hash("s")).collect()] == [96354, -2147483648, 0]


def test_yearmonth_and_millis(spark):
    df = spark.createDataFrame([(1260759144,)], "t bigint")
    assert df.select(utc_yearmonth("t")).first()[0] == 200912
    r = spark.createDataFrame([(1, 1, 3.0, 1260759144), (1, 1, 4.0, 1260759144123)], "uid bigint, mid bigint, score double, timestamp bigint")
    months = stats.monthly_rating_counts(r).collect()
    assert [(m["yearmonth"], m["count"]) for m in months] == [(200912, 2)]


def test_tokenize_unicode(spark):
    df = spark.createDataFrame([("Drama|Science Fiction, Ünïcode 東京2020!",)], "s string")
    assert df.select(tokenize("s")).first()[0] == ["drama", "science", "fiction", "ünïcode", "東京2020"]


def test_histogram_example(spark):
    r = spark.createDataFrame([(1, m, s, 0) for m, s in enumerate([0.5, 3.0, 5.0, 5.0])], "uid bigint, mid bigint, score double, timestamp bigint")
    assert stats.rating_histogram(r).first()["counts"] == [1, 0, 0, 0, 0, 1, 0, 0, 0, 2]


def test_release_dates_and_genre_substrings(spark):
    movies = spark.createDataFrame(
        [(1, "September 1, 1990", "Science Fiction"), (2, "April 2, 2001", "TV Movie"), (3, "", "cold drama"), (4, "april 2, 2001", None)],
        "mid bigint, issue string, genres string",
    ).withColumn("name", F.lit("n"))
    ratings = spark.createDataFrame([(1, 1, 4.0, 0)], "uid bigint, mid bigint, score double, timestamp bigint")
    newest = sorted(stats.newest_movies(movies, ratings).collect(), key=lambda r: r["rank"])
    assert [r["mid"] for r in newest] == [2, 1, 3, 4]
    assert newest[1]["score"] == 4.0 and newest[0]["score"] == 0.0
    member = {(r["genre"], r["mid"]) for r in stats.genre_membership(movies, ("Science", "Tv", "Old")).collect()}
    assert member == {("Science", 1), ("Tv", 2), ("Old", 3)}


def test_allowlist_items(spark):
    items = allowlist_ids(lines(spark, "1, 2,,3,", "3,4")).collect()
    assert sorted(r["item"] for r in items) == ["1", "2", "3", "4"]


def test_payload_extraction(spark):
    # Made-up log lines in the shipped format.
    log = spark.createDataFrame(
        [
            (1, None, "x INFO : MOVIE_RATING_PREFIX:-42|7|4.5|1704103200"),
            (2, None, "x INFO : MOVIE_RATING_PREFIX: 5 | 8 | 3.0 | 10 MOVIE_RATING_PREFIX:junk"),
            (3, None, "x INFO : request served"),
            (4, None, "MOVIE_RATING_PREFIX:1|2|3"),
        ],
        "pos bigint, logged_at timestamp, line string",
    )
    payloads = extract_rating_payloads(log)
    assert sorted(r["payload"] for r in payloads.collect()) == ["-42|7|4.5|1704103200", "1|2|3", "5 | 8 | 3.0 | 10"]
    events, dropped = parse_rating_events(payloads)
    assert sorted((r["uid"], r["mid"]) for r in events.collect()) == [(-42, 7), (5, 8)]
    assert dropped.count() == 1


def events_df(spark, rows):
    return spark.createDataFrame(rows, "pos bigint, uid bigint, mid bigint, score double, timestamp bigint")


def test_recent_keeps_40_uses_20(spark):
    ev = events_df(spark, [(i, 1, i, 3.0, 1000 + i) for i in range(45)])
    recent = realtime.recent_ratings(ev).collect()
    assert len(recent) == 40 and sum(r["used"] for r in recent) == 20
    assert min(r["pos"] for r in recent) == 5


def test_score_formula_examples(spark):
    cands = spark.createDataFrame([(1, 100), (2, 200)], "uid bigint, rid bigint")
    recent = spark.createDataFrame(
        [(1, 11, 5.0), (1, 12, 4.0), (1, 13, 3.0), (1, 14, 5.0), (2, 21, 3.0), (2, 22, 1.0)], "uid bigint, mid bigint, score double"
    )
    edges = spark.createDataFrame(
        [(100, 11, 0.9), (100, 12, 0.8), (100, 13, 0.7), (100, 14, 0.6), (200, 21, 0.8), (200, 22, 0.8)], "mid bigint, rid bigint, sim double"
    )
    got = {r["uid"]: r["score"] for r in realtime.score_candidates(cands, recent, edges).collect()}
    assert got[1] == pytest.approx((4.5 + 3.2 + 2.1) / 3 + 1.0, abs=1e-9)
    assert got[2] == pytest.approx(0.6, abs=1e-9)


def test_candidates_drop_seen_first(spark):
    recs = spark.createDataFrame([(5, [(1, 0.9), (2, 0.8), (3, 0.7)])], f"mid bigint, recs {REC}")
    triggers = spark.createDataFrame([(9, 5)], "uid bigint, mid bigint")
    seen = spark.createDataFrame([(9, 1)], "uid bigint, mid bigint")
    got = realtime.stream_candidates(triggers, [seen], recs, k=2).collect()
    assert [r["rid"] for r in sorted(got, key=lambda r: r["rank"])] == [2, 3]
    # A trigger movie with no neighbour list gives no candidates.
    assert realtime.stream_candidates(spark.createDataFrame([(9, 6)], "uid bigint, mid bigint"), [seen], recs).count() == 0


def test_touched_user_without_candidates_gets_empty_list(spark):
    current = spark.createDataFrame([(9, [(1, 2.0)]), (8, [(3, 1.0)])], f"uid bigint, recs {REC}")
    touched = spark.createDataFrame([(9,), (7,)], "uid bigint")
    scored = spark.createDataFrame([], "uid bigint, mid bigint, score double")
    out = {r["uid"]: r["recs"] for r in realtime.replace_user_recs(current, realtime.fresh_lists(touched, scored)).collect()}
    assert out[9] == [] and out[7] == [] and out[8][0]["rid"] == 3


def test_upsert_keeps_original_time(spark):
    stored = spark.createDataFrame([(1, 7, 2.0, 100), (1, 7, 2.5, 150)], "uid bigint, mid bigint, score double, timestamp bigint")
    changes = spark.createDataFrame([(1, 7, 4.5, 200), (2, 7, 1.0, 300)], "uid bigint, mid bigint, score double, timestamp bigint")
    got = sorted(tuple(r) for r in maintenance.upsert_ratings(stored, changes).collect())
    assert got == [(1, 7, 4.5, 100), (1, 7, 4.5, 150), (2, 7, 1.0, 300)]


def test_register_examples(spark):
    when = datetime(2024, 1, 1, tzinfo=timezone.utc)
    reqs = spark.createDataFrame(
        [(1, when, "register", "abc"), (2, when, "register", "polygenelubricants"), (3, when, "register", "abc"), (4, when, "register", "old")],
        "req_id bigint, sent_at timestamp, endpoint string, username string",
    )
    accounts = spark.createDataFrame([(1, "old", False, 0, ["Drama"])], "uid bigint, username string, first boolean, timestamp bigint, pref_genres array<string>")
    users, _ = maintenance.register_users(reqs, accounts)
    got = sorted((r["username"], r["uid"], r["first"]) for r in users.collect())
    assert got == [("abc", 96354, True), ("old", 1, False), ("polygenelubricants", -2147483648, True)]


def test_tags_aggregate_exact_text(spark):
    tags = spark.createDataFrame(
        [(1, 5, "b", 0), (2, 5, "B", 0), (3, 5, "b", 0), (4, 5, "", 0), (1, 6, " x ", 0)], "uid bigint, mid bigint, tag string, timestamp bigint"
    )
    got = {r["mid"]: r["tags"] for r in catalog.aggregate_tags(tags).collect()}
    assert got == {5: "|B|b", 6: " x "}


def test_fail_fast_mode_names_the_bad_line(spark):
    from cinesift.sources.loader_files import require_clean

    _, quarantine = parse_rating_lines(lines(spark, "3,7,2.5,1", "3,7,NaN,1"))
    with pytest.raises(ValueError, match="NaN"):
        require_clean(quarantine, "rating")
    _, clean = parse_rating_lines(lines(spark, "3,7,2.5,1"))
    require_clean(clean, "rating")


def test_store_versions_and_formats(spark, tmp_path):
    from cinesift.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    first = store.write(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t", cluster_by=["k"])
    second = store.write(spark.createDataFrame([(2, "b")], "k bigint, v string"), "t", fmt="json")
    assert [r["k"] for r in first.collect()] == [1] and [r["k"] for r in second.collect()] == [2]
    assert store.read("t").collect()[0]["v"] == "b"
    # A fresh store object finds the newest version through the manifest.
    assert TableStore(spark, str(tmp_path / "store")).latest_path("t") == store.latest_path("t")
