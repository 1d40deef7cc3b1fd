"""Suggests categories for wallet descriptions that are misspelt or new."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
)

from tallyhouse.functions.wording import wording_of
from tallyhouse.operators.categories import RuleBook
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.scratch import stage

_NUM_FEATURES = 1 << 14
_NGRAM_LENGTH = 4
_SMOOTHING = 0.001


def suggest_categories(
    wallet: DataFrame, rules: RuleBook, trained_before: date
) -> DataFrame:
    """Train on rule-labelled transactions before `trained_before` and predict a rule for the rest.

    The model is naive Bayes over character n-grams, which are robust to typos. It never sees the
    rules' phrases. Transactions are first deduplicated by normalised description, so training and
    inference costs scale with the number of distinct descriptions rather than transactions.
    """
    is_training = f"rule_no IS NOT NULL AND transaction_date < DATE '{trained_before}'"
    transactions = (
        rules.categorize(wallet.filter("description IS NOT NULL"))
        .withColumn("wording", wording_of("description"))
        .selectExpr(
            "txn_seq", "rule_no", "wording", f"({is_training}) IS TRUE AS training"
        )
    )
    descriptions = stage(
        transactions.groupBy("wording", "rule_no", "training").count(), "wordings"
    )
    to_score = transactions.filter("NOT training")
    predictions = _predict(
        descriptions.filter("training"), descriptions.filter("NOT training")
    )
    return lookup_join(to_score, predictions, ["wording"], "left").select(
        "txn_seq", "rule_no", "predicted_rule_no", "confidence"
    )


def _predict(training: DataFrame, to_score: DataFrame) -> DataFrame:
    to_score = to_score.select("wording").distinct()
    rule_counts = sorted(training.groupBy("rule_no").sum("count").collect())
    if not rule_counts:
        null_columns = [
            "cast(NULL AS bigint) predicted_rule_no",
            "cast(NULL AS double) confidence",
        ]
        return to_score.selectExpr("wording", *null_columns)
    classes, class_sizes = (
        lit(list(values)).cast("array<bigint>") for values in zip(*rule_counts)
    )
    label = (array_position(classes, col("rule_no")) - 1).cast("int")
    # Give every rule the same total weight; otherwise order income would dominate the rare classes.
    examples = training.withColumn("label", label).withColumn(
        "weight", col("count") / get(class_sizes, "label")
    )
    model = NaiveBayes(weightCol="weight", smoothing=_SMOOTHING).fit(
        _with_features(examples)
    )
    predictions = model.transform(_with_features(to_score)).select(
        "wording",
        get(classes, col("prediction").cast("int")).alias("predicted_rule_no"),
        array_max(vector_to_array("probability")).alias("confidence"),
    )
    return stage(predictions, "wording-predictions")


def _with_features(descriptions: DataFrame) -> DataFrame:
    padded = concat(lit(" "), "wording", lit(" "))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{_NGRAM_LENGTH}}}))."), 1)
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(descriptions.withColumn("grams", ngrams))
