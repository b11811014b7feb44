"""Staging views over the raw application records.

``stg_applications`` gives one typed row per raw record; the category view
gives one row per listed development category.  Neither trims, de-duplicates
nor drops rows: the data tests downstream exist to find what they would hide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dalens.functions.staging import cents, strict_timestamp_ntz

STAGED_COLUMNS = [
    "application_number",
    "council_name",
    "application_status",
    "application_type",
    "development_cost",
    "number_of_new_dwellings",
    "number_of_storeys",
    "date_last_updated",
]


def staged_columns(strict: bool = True) -> list[Column]:
    """The eight staged columns as expressions over a raw record."""
    updated = F.col("DateLastUpdated")
    return [
        F.col("PlanningPortalApplicationNumber").alias("application_number"),
        F.col("Council.CouncilName").alias("council_name"),
        F.col("ApplicationStatus").alias("application_status"),
        F.col("ApplicationType").alias("application_type"),
        cents(F.col("CostOfDevelopment")).alias("development_cost"),
        F.col("NumberOfNewDwellings").cast("bigint").alias("number_of_new_dwellings"),
        F.col("NumberOfStoreys").cast("bigint").alias("number_of_storeys"),
        (strict_timestamp_ntz(updated) if strict else updated.try_cast("timestamp_ntz")).alias(
            "date_last_updated"
        ),
    ]


def stg_applications(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One typed row per raw record, repeats included.

    A non-null ``DateLastUpdated`` that is not a timestamp fails the job, as a
    strict cast would.  Columns named in ``by`` lead the row.
    """
    return raw.select(*by, *staged_columns())


def stg_application_categories(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per element of each record's category list.

    A null or empty list gives no row; repeated elements and null numbers are
    kept.  Only two nested columns are read from storage.  Columns named in ``by`` lead the row.
    """
    return raw.select(
        *by,
        F.col("PlanningPortalApplicationNumber").alias("application_number"),
        F.explode("DevelopmentType").alias("_category"),
    ).select(*by, "application_number", F.col("_category.DevelopmentType").alias("development_type"))


def join_categories_applications(cats: DataFrame, apps: DataFrame) -> DataFrame:
    """Every (category row, staged record) pair sharing an application number.

    An inner equi-join: null numbers and uncategorised records drop out, and a
    number carried by k records multiplies its category rows by k.  Both sides
    grow with the data, so the join is left to Spark's planner, and adaptive
    execution splits a skewed key's partition.
    """
    right = apps.select(
        "application_number",
        "council_name",
        "application_status",
        "application_type",
        "development_cost",
        "date_last_updated",
    )
    return cats.join(right, "application_number", "inner")
