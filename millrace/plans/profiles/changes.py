"""Transformations over the profile CDC log: after images, current state, version history and payment checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, struct, when

from millrace.functions.times import from_epoch_days, parse_instant
from millrace.operators.as_of import as_of_join
from millrace.operators.keyed import earliest_by_key, latest_by_key
from millrace.operators.ordering import NearestNonNull, Ordering, Sum
from millrace.sources.change_log import DELETE_OP
from millrace.sources.schemas import PROFILE_IMAGE

CURRENT_FIELDS = (
    "full_name",
    "device_id",
    "home_region",
    "home_city",
    "home_country",
    "associated_accounts",
    "credit_cards",
    "email",
    "phone_number",
    "date_of_birth",
)
# These fields are versioned because payments are checked against them.
VERSIONED_FIELDS = ("device_id", "home_country", "associated_accounts")


def after_image_columns(*field_names: str) -> list[Column]:
    """Return after-image fields, converting epoch days to dates and zoned timestamp strings to timestamps."""
    converters = {"date_of_birth": from_epoch_days, "created_at": parse_instant}
    fields = {name: col(f"after_row.{name}") for name in field_names}
    return [
        (converters[name](raw) if name in converters else raw).alias(name)
        for name, raw in fields.items()
    ]


def extract_after_images(changes: DataFrame) -> DataFrame:
    """Return the after image of every change that has one, without merging or deduplicating."""
    return changes.filter(_has_after_image()).select(
        "msg_offset", *after_image_columns(*PROFILE_IMAGE.names)
    )


def summarize_changes(changes: DataFrame) -> DataFrame:
    """Flatten each change into one row with its log position and after-image contact details."""
    return changes.select(
        "msg_offset",
        "user_id",
        "op",
        "rowtime",
        col("before_row").isNotNull().alias("has_before"),
        "source_info.lsn",
        col("txn_info.id").alias("txn_id"),
        *after_image_columns(
            "full_name", "credit_cards", "phone_number", "date_of_birth"
        ),
    )


def get_current_profiles(changes: DataFrame) -> DataFrame:
    """Return the latest profile for each user, excluding deleted profiles.

    Changes are ordered by LSN rather than arrival, so a late or duplicate change cannot overwrite a newer one.
    """
    images = changes.select(
        "user_id", "source_info.lsn", "msg_offset", _profile(*CURRENT_FIELDS)
    )
    latest = latest_by_key(images, ["user_id"], ["lsn", "msg_offset"])
    return latest.filter(col("profile").isNotNull()).select(
        "user_id", "lsn", "profile.*"
    )


def build_profile_versions(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each profile. A delete closes the current version's validity interval."""
    images = changes.select(
        "user_id",
        "source_info.lsn",
        "msg_offset",
        "rowtime",
        _profile(*VERSIONED_FIELDS),
    )
    has_profile = col("profile").isNotNull()
    ordering = Ordering(images, ["user_id"], ["lsn"])
    deduplicated = earliest_by_key(images, ["user_id", "lsn"], ["msg_offset"])
    numbered = ordering.with_earlier(
        deduplicated, {"versions": Sum(has_profile.cast("int"))}
    )
    return (
        ordering.with_later(numbered, {"rowtime": NearestNonNull(col("rowtime"))})
        .filter(has_profile)
        .select(
            "user_id",
            (col("earlier.versions") + 1).cast("int").alias("version_no"),
            col("rowtime").alias("valid_from"),
            col("later.rowtime").alias("valid_to"),
            col("later.rowtime").isNull().alias("is_current"),
            "profile.*",
        )
    )


def check_payments(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Compare each payment's country, device and account with the payer's profile as of the payment time.

    The three flags are null if the payer had no profile at that time.
    """
    events = payments.select(
        "transaction_id",
        "user_id",
        "rowtime",
        "address.country",
        "device_id",
        "payer_account_no",
    )
    versions = changes.select(
        "user_id", "rowtime", "msg_offset", _profile(*VERSIONED_FIELDS)
    )
    joined = as_of_join(
        events.distinct(),
        versions,
        "user_id",
        "rowtime",
        "msg_offset",
        event_sample=events,
    )
    profile = col("version.profile")
    is_listed = array_contains(profile["associated_accounts"], col("payer_account_no"))
    return joined.select(
        "transaction_id",
        "user_id",
        profile.isNotNull().alias("has_profile"),
        (col("country") != profile["home_country"]).alias("abroad"),
        (col("device_id") != profile["device_id"]).alias("other_device"),
        when(profile.isNotNull(), ~coalesce(is_listed, lit(False))).alias(
            "unlisted_account"
        ),
    )


def _has_after_image() -> Column:
    return (col("op") != DELETE_OP) & col("after_row").isNotNull()


def _profile(*field_names: str) -> Column:
    return when(_has_after_image(), struct(*after_image_columns(*field_names))).alias(
        "profile"
    )
