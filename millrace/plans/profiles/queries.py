"""Batch profile queries over an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.profiles import changes, jobs
from millrace.sinks.folder_table import publish
from millrace.sources.tables import read_table
from millrace.workspace import new_temp_path


def profile_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed after-images from the profile change log."""
    return changes.extract_after_images(read_table(spark, data_dir, "profile_changes"))


def profile_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of current profiles."""
    current_df = changes.get_current_profiles(
        read_table(spark, data_dir, "profile_changes")
    )
    return publish(current_df, new_temp_path(spark, "profiles"))


def profile_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of profile versions with their validity intervals."""
    versions_df = changes.build_profile_versions(
        read_table(spark, data_dir, "profile_changes")
    )
    return publish(versions_df, new_temp_path(spark, "profile_versions"))


def profile_insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each user's first registration and return the resulting table."""
    changes_df = read_table(spark, data_dir, "profile_changes")
    return jobs.load_registrations(changes_df, new_temp_path(spark, "registrations"))


def payments_against_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each payment against the payer's profile as of the payment time."""
    payments_df = read_table(spark, data_dir, "payments")
    return changes.check_payments(
        payments_df, read_table(spark, data_dir, "profile_changes")
    )
