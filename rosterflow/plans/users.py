"""Plans that analyze the stored users."""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.jobs.upkeep import merge_people
from rosterflow.operators import identities, names, quality, reports
from rosterflow.plans.workspace import Workspace
from rosterflow.sources.feed import Feed


def users_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts, length range and most frequent value per profile column."""
    return quality.profile_columns(Feed(spark, data_dir).stored_users())


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality violations: missing values, invalid emails and invalid dates."""
    return quality.find_rule_violations(Feed(spark, data_dir).stored_users())


def shared_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames associated with more than one email."""
    return quality.find_shared_usernames(Feed(spark, data_dir).stored_users())


def split_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address into street number, combined street and city, state and country."""
    return reports.split_addresses(Feed(spark, data_dir).stored_users())


def users_by_country_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country and gender, with subtotals and a grand total."""
    return reports.users_by_country_gender(Feed(spark, data_dir).stored_users())


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new accounts per month, with a running total."""
    return reports.registrations_by_month(Feed(spark, data_dir).stored_users())


def similar_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: same date of birth, and names at edit distance 1 or 2."""
    return names.find_similar_names(Feed(spark, data_dir).stored_users())


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each user id to an identity by transitively linking shared emails and phone numbers."""
    return identities.resolve_identities(Feed(spark, data_dir).stored_users())


def merge_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return one consolidated profile per identity, and write the id-to-identity mapping."""
    users_df = Feed(spark, data_dir).stored_users()
    workspace = Workspace(spark, out_dir)
    return merge_people(
        users_df, workspace.snapshots("people"), workspace.snapshots("identities")
    )
