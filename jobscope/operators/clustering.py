"""Two-cluster k-means over a label index, one point per cleaned posting.

All points of one label share one value, so a feature is fully described by
its label dictionary: the histogram of (x = ``label_index``, w =
``label_count``). Both methods work on that histogram, never on postings.

* :func:`exact_two_means` finds the best split. In one dimension the optimal
  two clustering is a threshold; with running sums ``W = sum(w)`` and
  ``S = sum(w x)`` over the sorted histogram, the cost of cutting after a
  value is ``sum(w x^2) - S_left^2 / W_left - S_right^2 / W_right``. For a
  label index (x = 0..D-1, dense) the running sums are computed in blocks of
  consecutive x without any sort; for other histograms they come from
  :func:`jobscope.operators.ordering.with_position`. The best cut is a
  distributed top-1, and the reported centres, sizes and cost come from a
  final pass that sums squared distances to the centres.
* :func:`mllib_kmeans` fits ``pyspark.ml.clustering.KMeans`` (k-means||,
  seeded) on the weighted histogram. It may stop at a local optimum. The
  fitted centres are then polished with Lloyd steps on the histogram until
  the assignment is stable, so each reported centre is the mean of the points
  nearest to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.encoding import label_dictionaries, label_dictionary
from jobscope.operators.ordering import with_position

def histogram(jobs: DataFrame, column: str) -> DataFrame:
    """``x`` (label index) and ``w`` (postings) for every label of ``column``, materialized once."""
    d = label_dictionary(jobs, column)
    return d.select(F.col("label_index").alias("x"), F.col("label_count").alias("w")).checkpoint(eager=True)


_BLOCKS = 1024
_ONE = "_one"


def _summaries(points: DataFrame, thresholds: dict) -> list:
    """Centre, size, largest x and cost of the groups ``x <= t`` (0) and ``x > t`` (1) per feature.

    Centres come first; the cost is then summed as ``w (x - centre)^2``,
    which stays accurate where ``sum(w x^2) - S^2 / W`` would cancel. At most
    two rows per feature are collected.
    """
    limit = F.lit(float("inf"))
    for feature, t in thresholds.items():
        limit = F.when(F.col("feature") == F.lit(feature), F.lit(float(t))).otherwise(limit)
    grouped = points.withColumn("cluster", F.when(F.col("x") <= limit, 0).otherwise(1))
    centers = grouped.groupBy("feature", "cluster").agg(
        F.sum("w").alias("size"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("center"),
        F.max("x").alias("upper"),
    )
    # Two rows per feature.
    costs = (
        grouped.join(F.broadcast(centers), ["feature", "cluster"])
        .groupBy("feature", "cluster", "center", "size", "upper")
        .agg(F.sum(F.col("w") * (F.col("x") - F.col("center")) * (F.col("x") - F.col("center"))).alias("cost"))
    )
    return costs.collect()


def _dense_running_sums(points: DataFrame) -> DataFrame:
    """Inclusive running sums ``w_running`` and ``wx_running`` over ``x`` = 0, 1, ..., D-1 of each feature.

    The values are dense integers, so rows fall into about ``_BLOCKS`` blocks
    of equal size per feature by ``floor(x / B)`` without sorting or
    sampling: block totals (one row per block) give each block's offset, and a
    window inside each block adds the rest. Per-feature totals ``_tw`` (of
    w) and ``_ts`` (of w x) are added as well.
    """
    per_feature = points.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_d"), F.sum("w").alias("_tw"), F.sum(F.col("w") * F.col("x")).alias("_ts")
    )
    width = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(_BLOCKS)))
    # One row per feature.
    blocked = (
        points.join(F.broadcast(per_feature), "feature")
        .withColumn("wx", F.col("w") * F.col("x"))
        .withColumn("_block", F.floor(F.col("x") / width))
    )
    totals = blocked.groupBy("feature", "_block").agg(F.sum("w").alias("_bw"), F.sum("wx").alias("_bwx"))
    earlier = Window.partitionBy("feature").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "feature",
        "_block",
        F.coalesce(F.sum("_bw").over(earlier), F.lit(0)).alias("_ow"),
        F.coalesce(F.sum("_bwx").over(earlier), F.lit(0.0)).alias("_owx"),
    )
    inside = Window.partitionBy("feature", "_block").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    # At most _BLOCKS + 1 rows per feature are broadcast.
    return (
        blocked.join(F.broadcast(offsets), ["feature", "_block"])
        .withColumn("w_running", F.col("_ow") + F.sum("w").over(inside))
        .withColumn("wx_running", F.col("_owx") + F.sum("wx").over(inside))
        .drop("_block", "_ow", "_owx", "_d")
    )


def _sorted_running_sums(points: DataFrame) -> DataFrame:
    """The same running sums for arbitrary x of one feature, through a global numbering."""
    totals = points.groupBy("feature").agg(F.sum("w").alias("_tw"), F.sum(F.col("w") * F.col("x")).alias("_ts"))
    ordered = with_position(points.withColumn("wx", F.col("w") * F.col("x")), [F.col("x").asc()], running_sums=("w", "wx"))
    # One row per feature.
    return ordered.join(F.broadcast(totals), "feature")


def two_means_splits(points: DataFrame, dense: bool = True) -> DataFrame:
    """Best threshold split of the weighted points of every feature at once.

    Input: ``feature``, ``x``, ``w``. Output per feature and group:
    ``feature``, ``cluster``, ``center``, ``size``, ``upper`` (the largest x
    of the group) and ``wssse`` (the feature's total cost). The best cut of
    each feature is a ``max_by`` aggregate over the candidate cuts (largest
    between-group term, then the lowest x), so no feature's rows meet in one
    window partition.
    """
    running = _dense_running_sums(points) if dense else _sorted_running_sums(points)
    wl = F.col("w_running").cast("double")
    sl = F.col("wx_running").cast("double")
    wr = F.col("_tw").cast("double") - wl
    sr = F.col("_ts").cast("double") - sl
    # Between-group term; the threshold maximising it minimises the cost.
    gain = sl * sl / wl + sr * sr / wr
    cuts = running.where(F.col("w_running") < F.col("_tw"))
    best = cuts.groupBy("feature").agg(F.max_by("x", F.struct(gain, -F.col("x"))).alias("t")).collect()
    thresholds = {r["feature"]: r["t"] for r in best}
    parts = _summaries(points, thresholds)
    cost = {}
    for r in parts:
        cost[r["feature"]] = cost.get(r["feature"], 0.0) + float(r["cost"])
    rows = [
        (r["feature"], r["cluster"], float(r["center"]), r["size"], float(r["upper"]), cost[r["feature"]]) for r in parts
    ]
    return points.sparkSession.createDataFrame(
        rows, "feature string, cluster int, center double, size bigint, upper double, wssse double"
    )


def exact_two_means(hist: DataFrame, dense: bool = False) -> DataFrame:
    """``cluster``, ``center``, ``size``, ``upper``, ``wssse`` of the best threshold split of a weighted histogram.

    ``upper`` is the largest x of the cluster, so a value belongs to the first
    cluster whose ``upper`` is at least the value.

    ``dense`` says that ``x`` takes exactly the values 0..D-1 once each (a
    label index), which allows running sums without a global sort. On equal
    cost the lowest threshold wins. With one distinct x there is one row,
    cluster 0, cost 0. Raises ``ValueError`` on an empty histogram.
    """
    points = hist.select(F.lit(_ONE).alias("feature"), F.col("x").cast("double").alias("x"), F.col("w"))
    out = two_means_splits(points, dense).drop("feature")
    if not out.take(1):
        raise ValueError("k-means needs at least one point")
    return out


def mllib_kmeans(hist: DataFrame, k: int = 2, seed: int = 1) -> DataFrame:
    """``cluster``, ``center``, ``size`` of an MLlib k-means fit on a weighted 1-D histogram.

    Clusters are numbered by ascending centre; a point halfway between two
    centres goes to the lower one.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = VectorAssembler(inputCols=["x"], outputCol="features").transform(hist).select("features", F.col("w").cast("double").alias("w"))
    points = points.checkpoint(eager=True)
    if points.isEmpty():
        raise ValueError("k-means needs at least one point")
    model = KMeans(k=k, seed=seed, weightCol="w").fit(points)
    centers = sorted(float(c[0]) for c in model.clusterCenters())
    sizes: list[int] = []
    while True:  # each step lowers the cost of a finite histogram, so this ends
        assigned = _assign(hist, centers)
        stats = assigned.groupBy("cluster").agg(F.sum("w").alias("size"), (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"))
        rows = sorted(stats.collect(), key=lambda r: r["cluster"])
        means = [float(r["mean"]) for r in rows]
        sizes = [int(r["size"]) for r in rows]
        if len(means) == len(centers) and all(abs(m - c) <= 1e-12 * max(1.0, abs(c)) for m, c in zip(means, centers)):
            break
        centers = means
    spark = hist.sparkSession
    return spark.createDataFrame(
        [(i, c, s) for i, (c, s) in enumerate(zip(centers, sizes))], "cluster int, center double, size bigint"
    )


def _assign(hist: DataFrame, centers: list[float]) -> DataFrame:
    """Nearest-centre cluster of each histogram row (centres sorted ascending)."""
    cluster = F.lit(0)
    for i in range(1, len(centers)):
        midpoint = (centers[i - 1] + centers[i]) / 2.0
        cluster = F.when(F.col("x") > F.lit(midpoint), F.lit(i)).otherwise(cluster)
    return hist.withColumn("cluster", cluster)


def format_cost(col) -> F.Column:
    """Cost as text: rounded half-up to 3 decimals, thousands separated, trailing zeros dropped."""
    text = F.format_number(F.round(col, 3), 3)
    text = F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, r"\.$", "")


def best_splits(jobs: DataFrame, features: dict[str, str] | None = None) -> DataFrame:
    """``feature``, ``cluster``, ``center``, ``size``, ``upper``, ``wssse`` of the best split of each label index."""
    features = features or {"title": "Title", "company": "Company"}
    dictionaries = label_dictionaries(jobs, features)
    points = dictionaries.select("feature", F.col("label_index").alias("x"), F.col("label_count").alias("w"))
    # The points are read several times: materialize them once (one row per
    # label, far smaller than the postings).
    return two_means_splits(points.checkpoint(eager=True), dense=True)


def kmeans_report(jobs: DataFrame, features: dict[str, str] | None = None) -> DataFrame:
    """``feature``, ``cluster``, ``center``, ``wssse``, ``wssse_text`` of the best split per feature."""
    return best_splits(jobs, features).select(
        "feature", "cluster", "center", "wssse", format_cost(F.col("wssse")).alias("wssse_text")
    )


def title_clusters(jobs: DataFrame) -> DataFrame:
    """One row per distinct title: ``Title``, ``title_index``, ``postings``, ``cluster``, ``center``.

    Shows which titles fall on either side of the best split of the title
    index: the frequent titles and the long tail.
    """
    titles = label_dictionaries(jobs, {"title": "Title"}).checkpoint(eager=True)
    hist = titles.select(F.col("label_index").alias("x"), F.col("label_count").alias("w"))
    split = exact_two_means(hist, dense=True)
    # At most two rows: the clusters and their upper bounds.
    low_upper = split.where(F.col("cluster") == 0).select("upper").scalar()
    cluster = F.when(F.col("label_index") <= low_upper, F.lit(0)).otherwise(F.lit(1))
    members = titles.withColumn("cluster", cluster)
    return members.join(F.broadcast(split.select("cluster", "center")), "cluster").select(
        F.col("label").alias("Title"),
        F.col("label_index").alias("title_index"),
        F.col("label_count").alias("postings"),
        "cluster",
        "center",
    )
