"""Identify attackers that share tooling by comparing wordlists (the usernames of failed logins)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from sshsift.functions.events import is_failure
from sshsift.operators.joins import skew_join
from sshsift.operators.similarity import SimilarSets

MIN_SIMILARITY = Fraction(3, 5)
MIN_NAMES = 8


def find_similar_sources(
    events: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_names: int = MIN_NAMES,
) -> DataFrame:
    """Find all source IP pairs whose wordlists have Jaccard similarity of at least `min_similarity`."""
    pairs = _build_wordlist_sets(events, min_similarity, min_names).pairs()
    return pairs.toDF("source_a", "source_b", "shared_names", "similarity")


def find_campaigns(
    events: DataFrame,
    min_similarity: Fraction = MIN_SIMILARITY,
    min_names: int = MIN_NAMES,
) -> DataFrame:
    """Group source IPs into campaigns, the connected components of the wordlist similarity graph.

    The minimum `source_ip` in each component is its campaign ID. Single-IP components are dropped.
    """
    members = _build_wordlist_sets(events, min_similarity, min_names).clusters()
    members = members.toDF("source_ip", "name_count", "campaign_id")
    campaign_sizes = members.groupBy("campaign_id").agg(
        count("*").alias("campaign_size")
    )
    return skew_join(
        members, campaign_sizes.filter(col("campaign_size") > 1), ["campaign_id"]
    ).select("source_ip", "campaign_id", "campaign_size", "name_count")


def _build_wordlist_sets(
    events: DataFrame, min_similarity: Fraction, min_names: int
) -> SimilarSets:
    failed_logins = events.filter(is_failure()).select("source_ip", "username")
    return SimilarSets(failed_logins, min_similarity, min_names)
