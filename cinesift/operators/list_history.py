"""The real-time list as it stood after each rating event.

A list depends on the user's newest event, their newest few events and the movies
they have seen, all as of the event's log position. The first two are carried
along the user's events in position order; a movie counts as seen from the
position of its first event on.

A very active user's events are cut into ranges of positions, which are walked
through in parallel. Each range starts from the newest events of the ranges before
it, and those are few, so no task has to read a user's whole history.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinesift.operators import realtime
from cinesift.operators.ranking import broadcast_if_small, top_k_per_group, unpack_recs

#: Log positions per range of a user's history.
RANGE_POSITIONS = 1 << 20
FIRST_POSITION = -(2**63)


def _walk(use: int):
    """For each event to report, the newest event and the ``use`` newest ones so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, newest = None, []
        for batch in batches:
            positions, users, triggers, ends, mids, scores = [], [], [], [0], [], []
            for uid, span, pos, mid, score, timestamp, report in zip(*(c.to_pylist() for c in batch.columns)):
                if (uid, span) != user:
                    user, newest = (uid, span), []
                insort(newest, (-timestamp, -pos, mid, score))
                del newest[use:]
                if report:
                    positions.append(pos)
                    users.append(uid)
                    triggers.append(newest[0][2])
                    mids += [e[2] for e in newest]
                    scores += [e[3] for e in newest]
                    ends.append(len(mids))
            entries = pa.StructArray.from_arrays([pa.array(mids, pa.int64()), pa.array(scores, pa.float64())], ["mid", "score"])
            recent = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)
            yield pa.RecordBatch.from_arrays(
                [pa.array(positions, pa.int64()), pa.array(users, pa.int64()), pa.array(triggers, pa.int64()), recent], ["pos", "uid", "mid", "recent"]
            )

    return run


def newest_as_of(events: DataFrame, use: int = 20, range_positions: int = RANGE_POSITIONS) -> DataFrame:
    """``pos, uid, mid, recent``: each event's user, and the movie of their newest
    event and their ``use`` newest ratings up to that position.

    ``events`` has ``pos, uid, mid, score, timestamp`` and ``since``, the position
    from which on a user's events are reported.
    """
    span = lambda pos: F.floor(F.col(pos) / range_positions)
    rows = events.withColumn("span", span("pos"))
    ends = top_k_per_group(rows, ["uid", "span"], [F.col("timestamp").desc(), F.col("pos").desc()], use)
    ends = ends.groupBy("uid", "span").agg(F.max("since").alias("since"), F.collect_list(F.struct("timestamp", "pos", "mid", "score")).alias("last"))
    before = Window.partitionBy("uid").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.withColumn("before", F.slice(F.sort_array(F.flatten(F.collect_list("last").over(before)), asc=False), 1, use))
    carried = carried.select("uid", "span", "since", F.inline("before"))
    columns = ["uid", "span", "pos", "mid", "score", "timestamp"]
    both = rows.select(*columns, "since", (F.col("pos") >= F.col("since")).alias("report")).unionByName(
        carried.select(*columns, "since", F.lit(False).alias("report"))
    )
    both = both.where(F.col("span") >= span("since")).select(*columns, "report")
    ordered = both.repartition("uid", "span").sortWithinPartitions("uid", "span", "pos")
    return ordered.mapInArrow(_walk(use), "pos long, uid long, mid long, recent array<struct<mid:long,score:double>>")


def lists_after_events(
    events: DataFrame,
    ratings: DataFrame,
    movie_recs: DataFrame,
    edges: DataFrame,
    use: int = 20,
    k: int = 20,
    threshold: float = 0.6,
    range_positions: int = RANGE_POSITIONS,
) -> DataFrame:
    """``pos, uid, recs``: the real-time list that each event led to.

    ``events`` is the whole history of its users, as for :func:`newest_as_of`. Each
    list is what :func:`realtime.refresh_user_recs` would give had the log ended
    at that position; ``movie_recs`` has one row per movie and ``edges`` its entries.
    """
    after = newest_as_of(events, use, range_positions).checkpoint()
    users = broadcast_if_small(events.select("uid").distinct())
    seen = ratings.join(users, "uid", "left_semi").select("uid", "mid", F.lit(FIRST_POSITION).alias("pos"))
    seen = seen.unionByName(events.select("uid", "mid", "pos")).groupBy("uid", F.col("mid").alias("rid")).agg(F.min("pos").alias("first"))
    near = after.select("pos", "uid", "mid").join(unpack_recs(movie_recs, "mid"), "mid").join(seen, ["uid", "rid"], "left")
    near = near.where(F.col("first").isNull() | (F.col("first") > F.col("pos")))
    near = top_k_per_group(near, ["pos"], [F.col("r").desc(), F.col("rid").asc()], k)

    # Every event is scored like a user of its own.
    scored = realtime.score_candidates(
        near.select(F.col("pos").alias("uid"), "rid"), after.select(F.col("pos").alias("uid"), F.inline("recent")), edges, threshold
    )
    lists = realtime.fresh_lists(after.select(F.col("pos").alias("uid")), scored).withColumnRenamed("uid", "pos")
    return after.select("pos", "uid").join(lists, "pos")
