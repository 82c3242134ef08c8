"""Supplier segmentation based on order response metrics."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwire.functions.codes import normalize_code, matches_code
from orderwire.functions.times import parse_date
from orderwire.operators import documents
from orderwire.operators.keyed import aggregate
from orderwire.sources.scratch import materialize
from orderwire.sources.warehouse import Warehouse

_FEATURES = ("changed_share", "rejected_share", "mean_delay_days")
# Seeded k-means depends on the partitioning, so the partition count is fixed regardless of the number of suppliers.
_PARTITIONS = 4


def _aggregate_supplier_metrics(bodies: DataFrame, min_responses: int) -> DataFrame:
    responses = documents.responses(
        bodies, "sender_gln", "status", "document_date", "origin_date"
    ).selectExpr(
        f"{normalize_code('sender_gln')} AS sender_gln",
        "status",
        f"datediff({documents.DOCUMENT_DAY}, {parse_date('origin_date')}) AS delay_days",
    )
    return aggregate(
        responses.dropna(subset=["sender_gln", "delay_days"]),
        ["sender_gln"],
        "count(*) AS responses",
        f"count_if({matches_code('status', 'Changed')}) / count(*) AS changed_share",
        f"count_if({matches_code('status', 'Rejected')}) / count(*) AS rejected_share",
        "avg(delay_days) AS mean_delay_days",
    ).filter(f"responses >= {min_responses:d}")


def _standardize_features(suppliers: DataFrame) -> DataFrame:
    stats = suppliers.selectExpr(
        *(f"struct(avg({name}), stddev_pop({name}))" for name in _FEATURES)
    ).first()
    z_scores = [
        f"({name} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
        for name, (mean, stddev) in zip(_FEATURES, stats)
    ]
    return suppliers.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )


def segment_suppliers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    segments: int = 4,
    min_responses: int = 3,
    restarts: int = 5,
) -> DataFrame:
    """Cluster suppliers by their change rate, rejection rate and mean response delay.

    Runs k-means on the standardized features. A single run can converge to a poor local optimum, so the best of
    ``restarts`` runs is kept. Seeds and row order are fixed, so the result is reproducible.
    """
    bodies = Warehouse(spark, input_dir, output_dir).read("bodies")
    suppliers = materialize(_aggregate_supplier_metrics(bodies, min_responses))
    n_suppliers = suppliers.count()
    if not n_suppliers:
        return suppliers.selectExpr("*", "0 AS segment")
    sorted_suppliers = (
        suppliers.repartition(_PARTITIONS, "sender_gln")
        .sortWithinPartitions("sender_gln")
        .checkpoint()
    )
    standardized = _standardize_features(sorted_suppliers)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, predictionCol="segment").fit(standardized)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_kmeans), seed)
            for seed in range(restarts)
        ]
    best_model = min(
        (future.result() for future in futures),
        key=lambda model: round(model.summary.trainingCost / n_suppliers, 9),
    )
    return best_model.transform(standardized).drop("features")
