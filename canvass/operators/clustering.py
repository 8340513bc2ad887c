"""Per-group k-means for a small number of groups, over sparse points with any number of named dimensions."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array, struct
from pyspark.sql.types import StructType

from canvass.operators.joins import join_group_stats, lookup_join
from canvass.operators.ordering import with_row_number
from canvass.operators.reshape import union_all
from canvass.session import run_concurrently
from canvass.sources.files import create_scratch_folder
from canvass.sources.tables import collect_bounded, materialize, read_table

MAX_GROUPS = 1000
NUM_RESTARTS = 4
# A fit converges when no centroid moves further than this. Reaching the iteration limit is an error.
CONVERGENCE_TOLERANCE = 1e-4
MAX_ITERATIONS = 5000


def _build_sparse_vectors(
    coordinates: DataFrame, key: str, point_id: str, dimension: str, value: str
) -> DataFrame:
    """Build one row per point with a sparse ``features`` vector, stored as Parquet partitioned by group."""
    dimensions = with_row_number(
        materialize(coordinates.select(key, dimension).distinct()), [key, dimension]
    )
    index_ranges = dimensions.groupBy(key).agg(
        F.min("number").alias("first"), count("*").cast("int").alias("size")
    )
    feature_index = join_group_stats(dimensions, index_ranges, [key]).selectExpr(
        key, dimension, "size", "int(number - first) AS index"
    )
    points = (
        lookup_join(coordinates, feature_index, [key, dimension], [point_id])
        .groupBy(key, point_id, "size")
        .agg(
            sort_array(
                collect_list(struct("index", col(value).cast("double").alias("x")))
            ).alias("entries")
        )
    )
    # No built-in function creates a sparse vector, so write its storage struct and read it back as VectorUDT.
    vector_expr = "struct(0Y AS type, size, entries.index AS indices, entries.x AS values) AS features"
    scratch_path = create_scratch_folder(coordinates.sparkSession)
    sorted_vectors = points.selectExpr(key, point_id, vector_expr).sortWithinPartitions(
        key, point_id
    )
    sorted_vectors.write.parquet(scratch_path, mode="append", partitionBy=key)
    schema = StructType([coordinates.schema[key], coordinates.schema[point_id]]).add(
        "features", VectorUDT()
    )
    return read_table(coordinates.sparkSession, scratch_path, schema)


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    # The block solver fails on a group with fewer distinct points than clusters.
    kmeans = KMeans(
        k=k,
        seed=seed,
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster_no",
    )
    model = kmeans.fit(points)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the cluster centres did not settle in {MAX_ITERATIONS} passes"
        )
    return model


def kmeans_per_group(
    coordinates: DataFrame, key: str, point_id: str, dimension: str, value: str, k: int
) -> DataFrame:
    """Return ``key``, ``point_id`` and a ``cluster_no`` below ``k`` for points given as one row per non-zero coordinate.

    Each group is clustered separately by MLlib, which uses all of its points for both initialization and iteration.
    Of several restarts, the model with the lowest training cost is used.
    """
    points = _build_sparse_vectors(coordinates, key, point_id, dimension, value)
    group_keys = collect_bounded(
        points.select(key).distinct(), MAX_GROUPS, "groups to cluster"
    )
    groups = [points.filter(col(key) == group_key) for (group_key,) in group_keys]
    fit_tasks = (
        partial(_fit_kmeans, group, k, seed)
        for group in groups
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(points.sparkSession, fit_tasks)
    assignments = [points.limit(0).withColumn("cluster_no", lit(0))]
    for offset, group in zip(range(0, len(models), NUM_RESTARTS), groups):
        best_model = min(
            models[offset : offset + NUM_RESTARTS],
            key=lambda model: model.summary.trainingCost,
        )
        assignments.append(best_model.transform(group))
    return union_all(assignments).drop("features")
