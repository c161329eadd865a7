"""Sorting suppliers into segments by k-means on their standardised scores."""

from __future__ import annotations

from operator import itemgetter

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from dockscore.operators.scorecard import SCORE_COLUMNS
from dockscore.sources.scratch import materialize

_STARTS, _MAX_STARTS = 3, 20
_POINTS_PER_PARTITION = 200_000


def segment_suppliers(cards: DataFrame, segments: int, seed: int) -> DataFrame:
    """Add ``segment``, numbered by each segment's smallest supplier id, and the ``distance`` to its mean."""
    suppliers = materialize(cards.select("supl_id", *SCORE_COLUMNS))
    size, *moments = suppliers.agg(
        count("*"),
        *[
            struct(avg(score), stddev_pop(score), F.min(score) < F.max(score))
            for score in SCORE_COLUMNS
        ],
    ).first()
    if not size:
        return suppliers.withColumns({"segment": lit(0), "distance": lit(0.0)})
    point = [
        (col(score) - mean) / spread if varies else lit(0.0)
        for score, (mean, spread, varies) in zip(SCORE_COLUMNS, moments, strict=True)
    ]

    centres = _fit_centres(suppliers, point, size, segments, seed)
    ranked = [
        struct(_distance(point, centre), lit(at).alias("cluster"))
        for at, centre in enumerate(centres)
    ]
    assigned = suppliers.withColumn("cluster", array_min(array(*ranked))["cluster"])
    clusters = (
        assigned.groupBy("cluster")
        .agg(F.min("supl_id"), array(*map(avg, point)))
        .collect()
    )
    labels = [
        when(
            col("cluster") == cluster,
            struct(lit(number).alias("segment"), _distance(point, mean)),
        )
        for number, (cluster, _, mean) in enumerate(sorted(clusters, key=itemgetter(1)))
    ]
    return assigned.withColumn("label", coalesce(*labels)).select(
        *suppliers.columns, "label.*"
    )


def _distance(point: list[Column], centre: list[float] | np.ndarray) -> Column:
    return sqrt(
        sum((axis - float(at)) ** 2 for axis, at in zip(point, centre, strict=True))
    ).alias("distance")


def _fit_centres(
    suppliers: DataFrame, point: list[Column], size: int, segments: int, seed: int
) -> list[np.ndarray]:
    """The centres of the best of a few starts that leave no segment empty.

    MLlib draws its starts partition by partition, so the points are laid out by their values alone. The same
    seed then gives the same segments on any cluster.
    """
    points = (
        suppliers.groupBy(array(*[F.round(axis, 9) for axis in point]).alias("point"))
        .count()
        .repartition(1 + size // _POINTS_PER_PARTITION, "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
        .persist()
    )
    try:
        if points.count() <= segments:
            return [row.features.toArray() for row in points.collect()]
        fits = []
        for start in range(_MAX_STARTS):
            model = KMeans(
                k=segments,
                weightCol="count",
                seed=seed + start,
                initSteps=3,
                maxIter=300,
            ).fit(points)
            if (
                0 not in model.summary.clusterSizes
                and len(model.clusterCenters()) == segments
            ):
                fits.append(
                    (
                        round(model.summary.trainingCost / size, 9),
                        start,
                        model.clusterCenters(),
                    )
                )
            if len(fits) == _STARTS:
                break
        if not fits:
            raise RuntimeError(f"k-means left a segment empty in {_MAX_STARTS} starts")
        return min(fits)[-1]
    finally:
        points.unpersist()
