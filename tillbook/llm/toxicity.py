"""Toxicity scoring and filtering, with thresholds calibrated per language.

A convolutional classifier is trained on a bounded sample of the labelled texts, broadcast, and
applied to every text without truncation. The text is its only input. All labelled rows not used for
training are then used to choose the best decision threshold for each language.
"""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.llm.frames import (
    broadcast_model,
    document_key,
    join_wide_to_narrow,
    map_texts,
    materialize,
    text_or_empty,
    unpack_row,
    pack_row,
)
from tillbook.llm.text_cnn import TextCnn
from tillbook.operators.joins import split_join, union_all

logger = logging.getLogger(__name__)

# One fold of the labelled rows is always held out from training, so some remain for calibration.
CALIBRATION_FOLDS = 10
THRESHOLD_STEPS = 100
HASH_RANGE = 1 << 53


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and threshold calibration settings.

    Attributes:
        max_examples: Maximum number of training texts per class.
        max_example_bytes: Maximum total bytes of training text per class.
        min_calibration: Minimum rows per class required to calibrate a language's threshold.
        default_threshold: Fallback for uncalibrated languages. Ties between candidate thresholds
            go to the one closest to this value.
    """

    max_examples: int = 3000
    max_example_bytes: int = 16 << 20
    min_calibration: int = 10
    default_threshold: float = 0.5


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return each row's id, ``score`` from 0 to 1, language ``threshold`` and ``rejected`` flag.

    Scores at or above the threshold are rejected. Null texts are scored as empty strings, long
    texts are not truncated, and duplicate rows get the same score. A null language is calibrated as
    a separate group. Labels that are null or match no document are ignored, and an id with
    conflicting labels counts as toxic. If either class has no examples, training is skipped and
    every score is 0. Other columns are ignored.

    Args:
        labels: A DataFrame with the id column and a ``toxic`` column of 1 or 0.
    """
    predictions = _classify_documents(
        documents, labels, config, id_column, text_column, language_column
    )
    return predictions.select(
        col("document.id").alias(id_column), "score", "threshold", "rejected"
    )


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, preserving all columns."""
    predictions = _classify_documents(
        documents, labels, config, id_column, text_column, language_column
    )
    rejected = materialize(predictions.filter("rejected").select("document"))
    rows = documents.select(
        pack_row(), document_key(id_column, text_column).alias("document")
    )
    return unpack_row(join_wide_to_narrow(rows, rejected, "document", "left_anti"), {})


def calibrate_thresholds(
    scored: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Choose each language's ``threshold`` from rows of ``language``, ``score`` and ``toxic``.

    Runs a grid search in steps of 0.01 to maximise F1. Languages with too few rows are omitted.
    """
    grid = transform(
        sequence(lit(1), lit(THRESHOLD_STEPS)), lambda n: n / THRESHOLD_STEPS
    )
    score_bin = F.size(F.filter(grid, lambda threshold: threshold <= col("score")))
    histogram = scored.groupBy("language", "toxic", score_bin.alias("reached")).count()
    candidates = histogram.select("*", posexplode(grid).alias("step", "threshold"))
    toxic = col("toxic")
    flagged = col("step") < col("reached")
    conditions = {
        "caught": toxic & flagged,
        "flagged": flagged,
        "toxic": toxic,
        "clean": ~toxic,
    }
    aggs = (
        F.sum(col("count") * cond.cast("int")).alias(name)
        for name, cond in conditions.items()
    )
    metrics = candidates.groupBy("language", "threshold").agg(*aggs)
    metrics = metrics.filter(least("toxic", "clean") >= max(config.min_calibration, 1))
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    sort_key = struct(
        f1, -F.abs(col("threshold") - config.default_threshold), "threshold"
    )
    return metrics.groupBy("language").agg(
        F.max(sort_key)["threshold"].alias("threshold")
    )


def _classify_documents(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_column: str,
    text_column: str,
    language_column: str,
) -> DataFrame:
    texts = documents.select(
        document_key(id_column, text_column).alias("document"),
        col(id_column).alias("id"),
        struct(language_column).alias("language"),
        text_or_empty(text_column).alias("text"),
    )
    doc_labels = labels.select(
        col(id_column).alias("id"), col("toxic").cast("boolean")
    ).dropna()
    doc_labels = split_join(doc_labels, texts.select("id"), ["id"], "left_semi")
    doc_labels = materialize(
        doc_labels.groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    class_sizes = dict(doc_labels.groupBy("toxic").count().collect())
    examples = _sample_training_examples(texts, doc_labels, class_sizes, config)

    sample = examples.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])
    targets = sample["toxic"].to_pylist()
    if len(set(targets)) == 2:
        positive_share = class_sizes[True] / sum(class_sizes.values())
        model = TextCnn.fit(sample["text"].to_pylist(), targets, positive_share)
        get_model = broadcast_model(documents.sparkSession, model)
        scores = map_texts(
            texts,
            lambda text: (get_model().score(text.decode(errors="replace")),),
            "score double",
        )
    else:
        logger.warning(
            "the labels lack toxic or clean examples, so nothing counts as toxic"
        )
        scores = texts.drop("text").withColumn("score", lit(0.0))
    scores = materialize(scores)

    held_out = split_join(doc_labels, examples.select("id"), ["id"], "left_anti")
    thresholds = materialize(
        calibrate_thresholds(split_join(scores, held_out, ["id"]), config)
    )
    threshold = coalesce("threshold", lit(config.default_threshold))
    predictions = split_join(scores, thresholds, ["language"], "left")
    return predictions.withColumns(
        {"threshold": threshold, "rejected": col("score") >= threshold}
    )


def _sample_training_examples(
    texts: DataFrame,
    labels: DataFrame,
    class_sizes: dict[bool, int],
    config: TrainingConfig,
) -> DataFrame:
    """Sample labelled training texts by id hash, up to the per-class row and byte limits."""
    toxic, draw = col("toxic"), col("draw")
    labels = labels.withColumn(
        "draw", pmod(xxhash64("id"), lit(HASH_RANGE)) / HASH_RANGE
    )

    def sample_class(label: bool) -> DataFrame:
        fraction = 2 * config.max_examples / class_sizes.get(label, 1)
        eligible = labels.filter(
            (toxic == label) & (draw < min(fraction, 1 - 1 / CALIBRATION_FOLDS))
        )
        return eligible.orderBy(draw).limit(config.max_examples)

    size = octet_length("text") + 1
    sampled_ids = broadcast(union_all(map(sample_class, (True, False))))
    candidates = materialize(
        texts.filter(size <= config.max_example_bytes).join(sampled_ids, "id")
    )
    bytes_by_class = Counter()
    cutoffs = {True: -1.0, False: -1.0}
    for label, draw_value, num_bytes in sorted(
        candidates.groupBy(toxic, draw).agg(F.sum(size)).collect()
    ):
        bytes_by_class[label] += num_bytes
        if bytes_by_class[label] <= config.max_example_bytes:
            cutoffs[label] = draw_value
    within_limit = draw <= when(toxic, cutoffs[True]).otherwise(cutoffs[False])
    return candidates.filter(within_limit).select("id", "draw", "toxic", "text")
