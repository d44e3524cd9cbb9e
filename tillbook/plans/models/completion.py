"""Predict which reservations will be completed.

Business, place, offer, user and hour of day are target-encoded by completion rate, smoothed towards
the overall rate for values with few reservations. The encodings are stored as tables and grow with
the data. A logistic regression combines the five encoded features. It is fitted on a holdout split
of the training rows to avoid target leakage.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from tillbook.functions.flags import is_completed
from tillbook.functions.times import HOUR, floor_div
from tillbook.model import DEFAULT_CUTOFF, RESERVATION
from tillbook.operators.joins import salted_join
from tillbook.operators.sizes import fits_broadcast
from tillbook.periods import Calendar, Span
from tillbook.session import checkpoint, store
from tillbook.sources.reader import Source

IDS = (*RESERVATION.group_ids, "user_id")
FACTORS = (*IDS, "hour")
EVIDENCE = tuple(f"{factor}_evidence" for factor in FACTORS)

# Smoothing strength: each encoding includes this many pseudo-observations at the overall rate.
PRIOR_RESERVATIONS = 10
HOLDOUT_MODULUS = 5
# Keeps every probability strictly between 0 and 1.
MAX_LOG_ODDS = 10.0


def reservation_completion_model(
    spark: SparkSession,
    source: str,
    *,
    cut_off: date = DEFAULT_CUTOFF,
    zone: str = "UTC",
) -> DataFrame:
    """Train a completion model and score each reservation made on or after ``cut_off``.

    ``probability`` depends only on earlier reservations and on the row's own ids and time.
    ``completed`` is the actual outcome.
    """
    tables = Source(spark, source)
    cutoff_ts = Calendar("day", zone).period(cut_off).first
    created_at = col("created_at")
    # Duplicate rows have the same hash, so they always land in the same split.
    is_holdout = (created_at < cutoff_ts) & (
        pmod(xxhash64(*IDS, created_at), lit(HOLDOUT_MODULUS)) == 0
    )
    reservations = tables.bookings(RESERVATION, [Span()]).select(
        *IDS,
        created_at,
        pmod(floor_div(created_at, HOUR), lit(24)).alias("hour"),
        is_completed().alias("completed"),
        is_holdout.alias("held_out"),
    )
    training = reservations.filter(created_at < cutoff_ts)
    row_count, completed_count, holdout_class_count = training.agg(
        count("*"),
        count_if("completed"),
        count_distinct(when(col("held_out"), col("completed"))),
    ).first()
    overall_rate = (completed_count + 1) / (row_count + 2)

    to_encode = reservations.filter(col("held_out") | (created_at >= cutoff_ts))
    encoded = checkpoint(
        _with_evidence(to_encode, _fit_target_encodings(training, overall_rate))
    )
    if holdout_class_count == 2:
        log_odds = _fit_log_odds(encoded.filter("held_out"))
    else:
        log_odds = lit(_logit(overall_rate))
    clipped_log_odds = least(greatest(log_odds, lit(-MAX_LOG_ODDS)), lit(MAX_LOG_ODDS))
    probability = (1 / (1 + exp(-clipped_log_odds))).alias("probability")
    return encoded.filter(created_at >= cutoff_ts).select(
        *IDS, created_at, "completed", probability
    )


def _fit_target_encodings(training: DataFrame, overall_rate: float) -> DataFrame:
    """Compute the smoothed shift in completion log odds for each ``factor`` and ``value``.

    ``from_all`` uses all training rows, and ``from_rest`` excludes the holdout split.
    """

    def compute_encoding(row_filter: Column) -> Column:
        completed = (
            count_if(row_filter & col("completed")) + PRIOR_RESERVATIONS * overall_rate
        )
        not_completed = count_if(row_filter) + PRIOR_RESERVATIONS - completed
        return log(completed / not_completed) - _logit(overall_rate)

    encodings = (
        training.unpivot(["completed", "held_out"], list(FACTORS), "factor", "value")
        .groupBy("factor", "value")
        .agg(
            compute_encoding(lit(True)).alias("from_all"),
            compute_encoding(~col("held_out")).alias("from_rest"),
        )
    )
    return store(encodings)


def _with_evidence(reservations: DataFrame, encodings: DataFrame) -> DataFrame:
    """Add a target-encoded column for each factor. Null and unseen ids are encoded as 0."""
    encoding = when(col("held_out"), col("from_rest")).otherwise(col("from_all"))
    df = reservations
    for factor, name in zip(FACTORS, EVIDENCE):
        lookup = encodings.filter(col("factor") == factor).select(
            col("value").alias(factor), "from_all", "from_rest"
        )
        if not fits_broadcast(lookup):
            lookup = store(
                lookup
            )  # Stored alone, a low-cardinality factor may still be broadcast.
        df = salted_join(df, lookup, [factor], "left", sample_of=reservations)
        df = df.withColumn(name, coalesce(encoding, lit(0.0))).drop(
            "from_all", "from_rest"
        )
    return df


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit a logistic regression on the encoded columns and return its log-odds expression."""
    labelled = examples.withColumn("label", col("completed").cast("double"))
    vectors = VectorAssembler(inputCols=list(EVIDENCE), outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(vectors)
    terms = (
        col(name) * float(weight) for name, weight in zip(EVIDENCE, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
