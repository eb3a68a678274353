"""Warehouse data model: dimension definitions, amount parsing and calendar dates."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StringType

from tallyhouse.functions.numbers import comma_decimal, truncate_to_integer
from tallyhouse.functions.times import to_calendar_date, truncate_to_month
from tallyhouse.operators.joins import deduplicate_dimension


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps a key to a label.

    If `active_flag` is set, only rows where that column is exactly "Y" provide labels.
    """

    table: str
    key: str
    label: str
    active_flag: str | None = None

    def is_active(self) -> Column:
        return col(self.active_flag) == "Y" if self.active_flag else lit(True)

    def labels(self, df: DataFrame) -> DataFrame:
        """Deduplicate the active rows to one label per key, omitting keys with no label."""
        return deduplicate_dimension(df.filter(self.is_active()), self.key, self.label)


SERVICE = Dimension("services", "id_service", "nom_service")
CATEGORY = Dimension("services", "id_service", "categorie")
COUNTRY = Dimension(
    "utilisateurs_dynamique",
    "id_utilisateur",
    "pays_utilisateur",
    active_flag="est_actif",
)
ZONE = Dimension("localisation", "id_localisation", "nom_az")
MONTH_NAME = Dimension("calendrier", "id_date", "mois")

BILLING = "facturation"
ASSETS = "actifs"
CALENDAR = "calendrier"
MAIN_AMOUNT = {BILLING: "total_brut", ASSETS: "cout_total"}


def amount(
    facts: DataFrame, name: str, truncate: bool = False, scale: int = 2
) -> Column:
    """Convert the string or numeric amount column `name` to a decimal, or null if it is unparseable.

    `truncate` drops the cents, which reproduces the figures of tools that split exports at every comma.
    """
    is_string = facts.schema[name].dataType == StringType()
    value = (
        comma_decimal(name, scale)
        if is_string
        else col(name).cast(f"decimal(18,{scale})")
    )
    return truncate_to_integer(value, scale) if truncate else value


def with_parsed_amounts(facts: DataFrame, *amount_cols: str) -> DataFrame:
    """Parse `amount_cols` as decimals. Call this before summing: inside `sum`, Spark would parse each string twice."""
    return facts.withColumns({name: amount(facts, name) for name in amount_cols})


def find_unparseable_rows(facts: DataFrame, name: str) -> DataFrame:
    """Return the fact rows whose amount `name` is unparseable or ambiguous, with a `reason` column.

    An amount is ambiguous when it can't be separated from the next one on a short line.
    """
    is_ambiguous = (
        col("is_ambiguous") if "is_ambiguous" in facts.columns else lit(False)
    )
    reason = when(is_ambiguous, f"ambiguous_{name}").otherwise(f"bad_{name}")
    return (
        facts.filter(amount(facts, name).isNull())
        .withColumn("reason", reason)
        .drop("is_ambiguous")
    )


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Return (id_date, day, month) derived from `date_complete`, since the calendar's other date columns are stale."""
    days = calendar.groupBy("id_date").agg(
        F.max(to_calendar_date("date_complete")).alias("day")
    )
    return days.withColumn("month", truncate_to_month("day"))
