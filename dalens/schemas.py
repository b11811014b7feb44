"""Schemas of the raw application record and the page envelope.

Records are parsed with an explicit schema rather than an inferred one: an
inferred schema drifts with the data (an always-empty category list would be
read as an array of strings) and costs an extra pass.
"""

from __future__ import annotations

from pyspark.sql import types as T

COUNCIL = T.StructType([T.StructField("CouncilName", T.StringType())])
CATEGORY = T.StructType([T.StructField("DevelopmentType", T.StringType())])
LOCATION = T.StructType(
    [
        T.StructField("FullAddress", T.StringType()),
        T.StructField("Suburb", T.StringType()),
        T.StructField("Postcode", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)

# One raw application record, field for field as the API names them.
RAW_RECORD = T.StructType(
    [
        T.StructField("PlanningPortalApplicationNumber", T.StringType()),
        T.StructField("Council", COUNCIL),
        T.StructField("ApplicationStatus", T.StringType()),
        T.StructField("ApplicationType", T.StringType()),
        T.StructField("CostOfDevelopment", T.DoubleType()),
        T.StructField("NumberOfNewDwellings", T.LongType()),
        T.StructField("NumberOfStoreys", T.LongType()),
        T.StructField("DateLastUpdated", T.StringType()),
        T.StructField("LodgementDate", T.StringType()),
        T.StructField("DeterminationDate", T.StringType()),
        T.StructField("ExhibitionRequired", T.StringType()),
        T.StructField("DevelopmentType", T.ArrayType(CATEGORY)),
        T.StructField("Location", T.ArrayType(LOCATION)),
    ]
)

RAW_FIELDS = [f.name for f in RAW_RECORD.fields]

# Landed page file: one raw response per row.
PAGE_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("run_id", T.StringType(), False),
        T.StructField("page_number", T.LongType()),
        T.StructField("landed_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

# Ingest run parameters, as started.
RUN = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("requested_pages", T.LongType(), False),
        T.StructField("page_size", T.LongType(), False),
        T.StructField("updated_from", T.StringType()),
    ]
)

COUNCIL_MART_KEYS = ["council_name", "application_status", "application_type"]
CATEGORY_MART_KEYS = ["council_name", "development_type", "application_status"]
