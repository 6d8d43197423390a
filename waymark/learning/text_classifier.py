"""Naive Bayes classification of sites by name and description.

The model is a table with one weight per observed (label, term) pair, and texts are scored by joining
against it, so there is no limit on the number of labels or the vocabulary size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.text import empty_as_null, fill_null
from waymark.operators.lookups import aggregate_per_key
from waymark.operators.maintenance import first_true_condition
from waymark.operators.ordering import top_per_group
from waymark.runtime import materialize, materialize_with_metrics

# Every fifth labelled row is held out to measure accuracy.
TEST_SPLIT_MODULUS = 5

# Weight of a name token relative to a description token. Names are short and more informative.
_NAME_WEIGHT = 3

# Interpolation weight for smoothing a term's per-label frequency with its frequency across all labels.
_BACKGROUND_WEIGHT = 0.1

# Added to every term's total count to down-weight rare terms.
_PSEUDOCOUNT = 100

# Weights are fixed-point integers in this unit, so their sums don't depend on row order.
_FIXED_POINT_UNIT = 1e-9


@dataclass(frozen=True)
class ClassificationResult:
    """The split, label and prediction for every row, with test set metrics."""

    rows: DataFrame
    figures: dict[str, float | int | None]


def _explode_terms() -> Column:
    """Explode the distinct alphanumeric tokens of the name and of the description into (term, times) rows."""

    def extract_terms(text_col: str, prefix: str, weight: int) -> Column:
        words = F.array_distinct(
            F.regexp_extract_all(
                F.lower(fill_null(text_col, "")), F.lit(r"[\p{L}\p{N}]+"), 0
            )
        )
        return F.transform(
            words, lambda word: F.struct(F.concat(F.lit(prefix), word), F.lit(weight))
        )

    terms = F.concat(
        extract_terms("nom_site", "name:", _NAME_WEIGHT),
        extract_terms("description", "", 1),
    )
    return F.inline_outer(terms).alias("term", "times")


def _fit_term_weights(train_df: DataFrame) -> DataFrame:
    """Return (term, guess, weight, prior). The weight is the log-likelihood ratio against a label without the term."""
    pair_counts = (
        train_df.select("guess", _explode_terms())
        .dropna()
        .groupBy("guess", "term")
        .agg(F.sum("times").alias("n"))
    )
    pair_counts, metrics = materialize_with_metrics(
        pair_counts, n_all=fill_null(F.sum("n"), 0)
    )
    label_counts = aggregate_per_key(
        pair_counts, ["guess"], F.sum("n").alias("n_label")
    ).join(train_df.groupBy("guess").count(), "guess")
    term_stats = pair_counts.join(
        aggregate_per_key(pair_counts, ["term"], F.sum("n").alias("n_term")), "term"
    ).join(label_counts, "guess")
    lift = (F.col("n") / F.col("n_label")) * (
        metrics["n_all"] / (F.col("n_term") + _PSEUDOCOUNT)
    )
    weight = (
        F.log1p(lift * (1 - _BACKGROUND_WEIGHT) / _BACKGROUND_WEIGHT)
        / _FIXED_POINT_UNIT
    )
    return materialize(
        term_stats.select(
            "term",
            "guess",
            weight.cast("long").alias("weight"),
            F.log("count").alias("prior"),
        )
    )


def classify(df: DataFrame, key: str, label: Column) -> ClassificationResult:
    """Train on the labelled rows outside the test split and predict ``label`` for every row.

    Returns key, split, label, predicted and ``margin``, the log odds of the prediction against the next best label.
    """
    split = first_true_condition(
        {"unlabelled": label.isNull(), "test": F.col(key) % TEST_SPLIT_MODULUS == 0},
        "train",
    )
    df = df.select(
        key, split.alias("split"), label.alias("label"), "nom_site", "description"
    )
    train_df = df.filter(F.col("split") == "train").withColumnRenamed("label", "guess")
    top_labels = (
        train_df.groupBy("guess").count().orderBy(F.desc("count"), "guess").take(2)
    )

    # A label that shares no term with a text scores its prior, so only the two most frequent can then matter.
    evidence = df.select(key, _explode_terms()).join(
        _fit_term_weights(train_df), "term"
    )
    evidence = evidence.select(
        key, "guess", "prior", (F.col("weight") * F.col("times")).alias("weight")
    )
    for top_label, count in top_labels:
        evidence = evidence.union(
            df.select(key, F.lit(top_label), F.log(F.lit(count)), F.lit(0))
        )
    scores = evidence.groupBy(key, "guess").agg(
        (F.max("prior") + F.sum("weight") * _FIXED_POINT_UNIT).alias("score")
    )
    predictions = top_per_group(scores, [key], [F.desc("score"), "guess"], 2).groupBy(
        key
    )
    margin = F.when(F.count("*") > 1, F.max("score") - F.min("score")).otherwise(
        math.inf
    )
    predictions = predictions.agg(
        F.min_by("guess", "rank").alias("predicted"), margin.alias("margin")
    )
    is_test = F.col("split") == "test"

    def accuracy(prediction: Column) -> Column:
        return F.try_divide(
            F.count_if(is_test & (F.col("label") == prediction)), F.count_if(is_test)
        )

    result_df, metrics = materialize_with_metrics(
        df.select(key, "split", "label").join(predictions, key, "left"),
        n_test=F.count_if(is_test),
        test_accuracy=accuracy(F.col("predicted")),
        baseline_accuracy=accuracy(F.lit(top_labels[0].guess if top_labels else None)),
    )
    return ClassificationResult(result_df, metrics)


def predict_site_kind(sites: DataFrame) -> ClassificationResult:
    """Classify sites as activities or places, training on those with exactly one of the two flags set."""
    is_activity, is_place = (
        fill_null(flag, False) for flag in ("est_activite", "est_lieu")
    )
    label = first_true_condition(
        {"activity": is_activity & ~is_place, "place": is_place & ~is_activity}
    )
    result = classify(sites, "site_id", label)
    log_odds = F.when(F.col("predicted") == "activity", F.col("margin")).otherwise(
        -F.col("margin")
    )
    score = fill_null(1 / (1 + F.exp(-log_odds)), 0.0)
    predicted = F.when(score >= 0.5, "activity").otherwise("place").alias("predicted")
    predictions = result.rows.select(
        "site_id", "split", "label", score.alias("activity_score"), predicted
    )
    return ClassificationResult(predictions, result.figures)


def predict_activity_category(feed: DataFrame) -> ClassificationResult:
    """Predict an activity's category. Labels come from the feed's sport category, falling back to culture."""
    result = classify(
        feed,
        "row_pos",
        F.coalesce(empty_as_null("act_sport"), empty_as_null("act_cult")),
    )
    return ClassificationResult(result.rows.drop("margin"), result.figures)
