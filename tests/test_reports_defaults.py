from fundcast.plans import reports
from fundcast.operators import reports as ops


def test_country_rates_default_minimum(spark, sf001):
    # The default of 100 expired loans per country keeps only large countries.
    rows = reports.country_funding_rates(spark, sf001).collect()
    assert all(r.expired >= 100 for r in rows)
    loan = spark.read.parquet(sf001 + "/loan.parquet")
    low = ops.funding_rates(loan, "location_country", 1).collect()
    assert len(low) > 0
