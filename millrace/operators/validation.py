"""Row-level validation against named rules, separating invalid rows instead of failing the job."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, lit, when


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Every input row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def passes_all_rules(rules: Mapping[str, Column]) -> Column:
    """Check whether a row passes every rule. A rule that evaluates to null counts as failed."""
    return coalesce(reduce(and_, rules.values()), lit(False))


def failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the sorted names of the rules that a row fails."""
    failed_names = (
        when(rules[name], None).otherwise(lit(name)) for name in sorted(rules)
    )
    return array_compact(array(*failed_names))


def validate(df: DataFrame, rules: Mapping[str, Column]) -> ValidationResult:
    """Split `df` into accepted and rejected rows, adding a `failed_rules` column to the rejected rows."""
    is_valid = passes_all_rules(rules)
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_valid).withColumn("failed_rules", failed_rules(rules)),
    )
