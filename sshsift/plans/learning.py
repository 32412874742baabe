"""Machine learning and pattern mining jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sshsift.ingest.logins import classify_lines, skipped_lines
from sshsift.learning import behaviour, habits, templates, triage_model
from sshsift.plans import LOG_YEAR
from sshsift.sources.scratch import materialize, new_folder
from sshsift.sources.tables import read_lines, read_table, read_tables


def alert_triage_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = datetime(2025, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Train and save a true positive classifier on alerts before the cutoff, then score the rest.

    Load the saved model from `<output>/model` with `PipelineModel.load`.
    """
    tables = read_tables(
        spark, data_dir, "alert_archive", "case_closures", "network_ranges"
    )
    examples = materialize(
        triage_model.build_labelled_examples(*tables), "alert-examples"
    )
    is_training = col("generated_at") < cutoff
    model_path = f"{output or new_folder(spark, 'triage')}/model"
    model = triage_model.train(examples.filter(is_training), model_path)
    return triage_model.score(examples.filter(~is_training), model).select(
        "alert_id", "label", "score"
    )


def source_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source IPs into six behavioural clusters using unsupervised learning."""
    return behaviour.cluster_sources(read_table(spark, data_dir, "auth_events"))


def unusual_login_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each successful login's anomaly score from its hour, host, network and method."""
    tables = read_tables(
        spark, data_dir, "auth_events", "network_ranges", "account_history"
    )
    return habits.score_logins(*tables)


def skipped_line_templates(
    spark: SparkSession, data_dir: str, year: int = LOG_YEAR
) -> DataFrame:
    """Mine recurring templates from skipped lines to find formats the parser could support next."""
    classified_lines = classify_lines(read_lines(spark, data_dir), year)
    return templates.mine_templates(skipped_lines(classified_lines))
