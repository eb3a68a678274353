"""Conditional expressions that label a row with the first rule it matches."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise`. Null conditions count as false."""
    branches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*branches, lit(otherwise).cast("string"))
