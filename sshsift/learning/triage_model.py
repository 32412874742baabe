"""A classifier trained on closed cases to predict which alerts are true positives.

The model is a regularized logistic regression on hashed alert features. It trains in a few
passes over the data, is deterministic across runs, and handles unseen feature values.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    exists,
    floor,
    lit,
    log2,
    pmod,
    try_divide,
    when,
)

from sshsift.archive.verdicts import BENIGN, with_verdicts
from sshsift.functions.log_syntax import INVALID_USER_MARKER
from sshsift.functions.times import HOUR, SECOND, micros, time_bucket
from sshsift.operators.networks import with_network
from sshsift.sources.filesystem import (
    to_literal_glob,
    require_replaceable,
    to_absolute_path,
)

_FEATURE_SLOTS = 1 << 12
# Top-level entries in a saved model's directory.
_MODEL_NAMES = ("metadata", "stages")


def build_labelled_examples(
    archive: DataFrame, closures: DataFrame, network_ranges: DataFrame
) -> DataFrame:
    """Return one row per alert with `traits` and `label` (0 benign, 1 true positive, null open)."""
    alerts = with_features(archive, network_ranges).select(
        "alert_id", "generated_at", "traits"
    )
    label = (col("classification") != BENIGN).cast("int").alias("label")
    return with_verdicts(alerts, closures).select(*alerts.columns, label)


def with_features(alerts: DataFrame, network_ranges: DataFrame) -> DataFrame:
    """Add the `traits` feature array, derived only from the alert's fields and source network."""
    duration_seconds = (micros("last_seen") - micros("first_seen")) / SECOND
    feature_exprs = {
        "zone": col("net_zone"),
        "severity": col("severity"),
        "events": _log2_bucket(col("event_count")),
        "accounts": _log2_bucket(array_size("unique_users")),
        "hosts": _log2_bucket(array_size("hostnames")),
        "pace": _log2_bucket(try_divide(duration_seconds, "event_count")),
        "time_of_day": pmod(time_bucket(4 * HOUR, "first_seen"), lit(6)),
        "superuser": col("username").isin("root", "admin"),
        "unknown_names": exists(
            "evidence", lambda line: line.contains(INVALID_USER_MARKER)
        ),
    }
    features = [
        concat_ws("=", lit(name), expr.cast("string"))
        for name, expr in feature_exprs.items()
    ]
    rule_crosses = [concat_ws(" ", "rule_id", feature) for feature in features]
    enriched = with_network(alerts, network_ranges)
    return enriched.select(
        *alerts.columns, array("rule_id", *features, *rule_crosses).alias("traits")
    )


def train(examples: DataFrame, path: str) -> PipelineModel | None:
    """Fit, save and return the reloaded model, or return None if no examples are labelled.

    Overwrites an existing model at `path`, and raises if the path contains anything else.
    """
    spark = examples.sparkSession
    require_replaceable(spark, path, _MODEL_NAMES)
    labelled = examples.filter(col("label").isNotNull())
    if labelled.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=_FEATURE_SLOTS
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.01, standardization=False, maxIter=50, tol=1e-7
    )
    model = Pipeline(stages=[hashing_tf, classifier]).fit(labelled)
    model.write().overwrite().save(to_absolute_path(spark, path))
    return PipelineModel.load(to_literal_glob(spark, path))


def score(alerts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `score`, the predicted probability of a true positive, or 0.5 if there is no model."""
    if model is None:
        return alerts.withColumn("score", lit(0.5))
    probability = vector_to_array(col("probability"))[1]
    return model.transform(alerts).select(*alerts.columns, probability.alias("score"))


def _log2_bucket(value: Column) -> Column:
    """Return floor(log2(value + 1)), or null if the value is null or negative."""
    return when(value >= 0, floor(log2(value + 1.0)))
