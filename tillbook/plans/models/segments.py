"""Segment merchants with k-means clustering."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, log

from tillbook.functions.flags import is_completed
from tillbook.model import RESERVATION
from tillbook.session import run_concurrently, checkpoint
from tillbook.sources.reader import Source

FEATURES = ("log_bookings", "completed_share", "reservation_share", "user_ratio")
SEEDS = (1, 2, 3)


def merchant_segments(
    spark: SparkSession, source: str, *, segments: int = 5
) -> DataFrame:
    """Cluster merchants by booking volume, completion rate, booking mix and repeat business.

    The four features are standardised, and volume is log-transformed so that large chains do not
    form segments of their own. One model is fitted per seed, and the lowest-cost model is used.
    """
    profiles = checkpoint(_profiles(Source(spark, source).all_bookings()))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features = profiles.withColumn("log_bookings", log("bookings"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="raw").transform(
        features
    )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled_features = scaler.fit(vectors).transform(vectors)

    def fit_kmeans(seed: int) -> KMeansModel:
        # The default solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=segments, seed=seed, maxIter=50, tol=0.01, solver="row")
        return kmeans.setPredictionCol("segment").fit(scaled_features)

    best_model = min(
        run_concurrently(spark, fit_kmeans, SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(scaled_features).select(*profiles.columns, "segment")


def _profiles(bookings: DataFrame) -> DataFrame:
    total = count("*")
    return (
        bookings.dropna(subset=["business_id"])
        .groupBy("business_id")
        .agg(
            total.alias("bookings"),
            (count_if(is_completed()) / total).alias("completed_share"),
            (count_if(col("kind") == RESERVATION.name) / total).alias(
                "reservation_share"
            ),
            (count_distinct("user_id") / total).alias("user_ratio"),
        )
    )
