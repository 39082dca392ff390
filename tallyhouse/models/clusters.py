"""Customer segmentation by purchasing behaviour."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, log1p

from tallyhouse.operators.semantic import summarise
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import keep

log = logging.getLogger(__name__)


def customer_clusters(
    facts: DataFrame,
    customers: DataFrame,
    num_clusters: int = 5,
    starts: int = 6,
    max_steps: int = 300,
) -> DataFrame:
    """Cluster customers by spend, order count and mean discount using k-means.

    Spend and order count are log-transformed and all three features are standardised, so that
    neither outlier accounts nor feature scales dominate the distances. Uses the best of ``starts``
    random initialisations. Raises ``ArithmeticError`` if none converges within ``max_steps``, and
    logs a warning if any cluster is empty.
    """
    totals = summarise(facts, "customer_id", ["sales", "orders", "avg_discount"])
    profiles = keep(totals.join(customers, "customer_id", "semi"))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))

    # Without the cast, standardising would amplify floating-point noise between equal discounts.
    discount = col("avg_discount").cast("decimal(14,12)")
    raw_features = array(log1p(greatest("sales", lit(0))), F.log("orders"), discount)
    profiles = profiles.withColumn("behaviour", array_to_vector(raw_features))
    scaler = StandardScaler(
        inputCol="behaviour", outputCol="features", withMean=True
    ).fit(profiles)
    scaled = scaler.transform(profiles)
    model = _fit_best_model(scaled, num_clusters, starts, max_steps)
    return model.transform(scaled).select(
        *totals.columns, col("prediction").alias("cluster_no")
    )


def _fit_best_model(
    df: DataFrame, num_clusters: int, starts: int, max_steps: int
) -> KMeansModel:
    """Return the converged model with the fewest empty clusters, breaking ties by training cost."""

    def fit(seed: int) -> KMeansModel:
        # The default block solver fails when there are fewer distinct points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, maxIter=max_steps, tol=0.01, solver="row"
        ).fit(df)

    def count_empty_clusters(model: KMeansModel) -> int:
        return num_clusters - sum(size > 0 for size in model.summary.clusterSizes)

    models = run_concurrently(
        df.sparkSession, *(partial(fit, seed) for seed in range(starts))
    )
    converged = [model for model in models if model.summary.numIter < max_steps]
    if not converged:
        raise ArithmeticError(f"k-means did not converge in {max_steps} steps")
    best = min(
        converged,
        key=lambda model: (count_empty_clusters(model), model.summary.trainingCost),
    )
    if count_empty_clusters(best):
        log.warning(
            "%d of %d clusters have no customer",
            count_empty_clusters(best),
            num_clusters,
        )
    return best
