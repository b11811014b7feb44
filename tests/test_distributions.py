"""Distributions of cost and storeys against the same questions in SQL."""

import pytest
from oracle import assert_matches_sql

from dalens.jobs import quality

COST_BANDS = """
WITH listed AS (
  SELECT CAST(CostOfDevelopment AS DECIMAL(18, 2)) AS cost,
         UNNEST(CASE WHEN COALESCE(len(DevelopmentType), 0) = 0 THEN [NULL] ELSE list_distinct(list_transform(DevelopmentType, lambda x: COALESCE(x.DevelopmentType, '<null>'))) END) AS kind
  FROM da_applications)
SELECT NULLIF(kind, '<null>') AS development_type,
       CASE WHEN cost IS NULL THEN 'missing' WHEN cost <= 0 THEN 'non_positive' WHEN cost < 10000 THEN '0'
            ELSE CAST(CAST(10 ** floor(log10(LEAST(cost, 100000000))) AS BIGINT) AS VARCHAR) END AS cost_band,
       COUNT(*) AS applications
FROM listed GROUP BY ALL
"""
STOREYS = """
WITH counts AS (
  SELECT ApplicationType AS application_type, NumberOfStoreys AS number_of_storeys, COUNT(*) AS applications
  FROM da_applications GROUP BY 1, 2)
SELECT *, applications / SUM(applications) OVER (PARTITION BY application_type) AS share FROM counts
"""


@pytest.mark.parametrize(("job", "sql"), [(quality.cost_band_distribution, COST_BANDS), (quality.storeys_profile, STOREYS)])
def test_distributions(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)
