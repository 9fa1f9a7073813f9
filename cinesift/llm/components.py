"""Connected components of a link table, computed by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id of each linked id's component.

    ``links`` has long columns ``a`` and ``b``; links with a null end are
    ignored. Returns ``id, component`` with one row per id that has a link.
    Every pass takes the smallest label among an id's neighbours and then
    follows that label's own label, so long chains shorten by about half. A hub
    with a large share of all links is combined before the shuffle.
    """
    links = links.where("a is not null and b is not null")
    ends = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other").distinct().checkpoint()
    labels = ends.groupBy("id").agg(F.min("other").alias("near")).select("id", F.least("id", "near").alias("component")).checkpoint()
    while True:
        near = (
            ends.join(labels.toDF("other", "label"), "other")
            .groupBy("id")
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        jump = labels.toDF("lower", "beyond")
        moved = (
            lower.join(jump, "lower", "left")
            .select("id", F.least("lower", "beyond").alias("component"), (F.least("lower", "beyond") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
