"""Report jobs over the stored loan, borrower and partner tables.

Each job has a DuckDB statement beside it that states the same result over the same
tables (registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.operators import reports, view
from fundcast.sources.tables import read_table

LOAN_VIEW_COLUMNS = ["id", "status", "country", "latitude", "longitude", "description",
                     "loan_amount", "terms_repayment_term", "tag_text", "posted_date",
                     "terms_disbursal_date", "borrower_count", "m_borrower_count",
                     "f_borrower_count", "pic_borrower_count"]


def loan_view_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full 31-column analysis view."""
    return view.loan_view(read_table(spark, base_dir, "loan"),
                          read_table(spark, base_dir, "loan_borrower"))


def loan_count_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.status_counts(read_table(spark, base_dir, "loan"))


LOAN_COUNT_BY_STATUS_SQL = """
SELECT status, count(*)::BIGINT AS loan_count FROM loan GROUP BY status
"""


def monthly_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_status_counts(read_table(spark, base_dir, "loan"))


MONTHLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('month', posted_date)::TIMESTAMP AS max_posted_date, status,
       count(*)::BIGINT AS loan_count
FROM loan WHERE status IN ('expired', 'funded')
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2
"""


def loan_count_by_sector(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.counts_by(read_table(spark, base_dir, "loan"), "sector")


LOAN_COUNT_BY_SECTOR_SQL = """
SELECT sector, count(*)::BIGINT AS loan_count FROM loan GROUP BY sector
ORDER BY loan_count DESC, sector NULLS LAST
"""


def loan_count_by_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.counts_by(read_table(spark, base_dir, "loan"), "activity")


LOAN_COUNT_BY_ACTIVITY_SQL = """
SELECT activity, count(*)::BIGINT AS loan_count FROM loan GROUP BY activity
ORDER BY loan_count DESC, activity NULLS LAST
"""


def country_funding_rates(spark: SparkSession, base_dir: str, min_expired: int = 100) -> DataFrame:
    """Country funding rates for countries with at least ``min_expired`` expired loans."""
    return reports.funding_rates(read_table(spark, base_dir, "loan"), "location_country",
                                 min_expired)


def country_funding_rates_sql(min_expired: int = 100) -> str:
    return f"""
SELECT location_country, expired, funded,
       expired::DOUBLE / (expired + funded) AS expiration_rate,
       funded::DOUBLE / (expired + funded) AS funding_rate
FROM (SELECT location_country,
             count(*) FILTER (WHERE status = 'expired')::BIGINT AS expired,
             count(*) FILTER (WHERE status = 'funded')::BIGINT AS funded
      FROM loan GROUP BY location_country)
WHERE expired >= 1 AND funded >= 1 AND expired >= {int(min_expired)}
ORDER BY expiration_rate DESC, location_country NULLS LAST
"""


COUNTRY_FUNDING_RATES_SQL = country_funding_rates_sql()


def sector_funding_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.funding_rates(read_table(spark, base_dir, "loan"), "sector")


SECTOR_FUNDING_RATES_SQL = """
SELECT sector, expired, funded,
       expired::DOUBLE / (expired + funded) AS expiration_rate,
       funded::DOUBLE / (expired + funded) AS funding_rate
FROM (SELECT sector,
             count(*) FILTER (WHERE status = 'expired')::BIGINT AS expired,
             count(*) FILTER (WHERE status = 'funded')::BIGINT AS funded
      FROM loan GROUP BY sector)
WHERE expired >= 1 AND funded >= 1
ORDER BY expiration_rate DESC, sector NULLS LAST
"""


def file_date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.file_date_coverage(read_table(spark, base_dir, "loan"))


FILE_DATE_COVERAGE_SQL = """
SELECT file_index,
       max(date_trunc('month', posted_date))::TIMESTAMP AS max_posted_date,
       min(date_trunc('month', posted_date))::TIMESTAMP AS min_posted_date,
       count(*)::BIGINT AS loan_count
FROM loan GROUP BY file_index ORDER BY max_posted_date NULLS LAST, file_index
"""


def borrower_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return view.borrower_rollup(read_table(spark, base_dir, "loan_borrower"))


BORROWER_ROLLUP_SQL = """
SELECT loan_id, count(*)::BIGINT AS borrower_count,
       count(*) FILTER (WHERE gender = 'M')::BIGINT AS m_borrower_count,
       count(*) FILTER (WHERE gender = 'F')::BIGINT AS f_borrower_count,
       count(*) FILTER (WHERE pictured IS TRUE)::BIGINT AS pic_borrower_count
FROM loan_borrower WHERE loan_id IS NOT NULL GROUP BY loan_id
"""


def loan_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return loan_view_table(spark, base_dir).select(*LOAN_VIEW_COLUMNS)


# The analysis view as SQL, with the same renames as the job; other statements build on it.
LOAN_VIEW_FULL_SQL = f"""
WITH resolved AS (
    SELECT {", ".join(f"{stored} AS {name}" for stored, name in view.VIEW_COLUMNS)}
    FROM loan WHERE status = 'expired' OR status = 'funded'),
people AS ({BORROWER_ROLLUP_SQL})
SELECT resolved.*, people.* EXCLUDE (loan_id) FROM resolved LEFT JOIN people ON loan_id = id
"""

LOAN_VIEW_SQL = ("SELECT " + ", ".join(LOAN_VIEW_COLUMNS) + " FROM (" + LOAN_VIEW_FULL_SQL
                 + ")")


def single_loan_partners(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.single_loan_partners(read_table(spark, base_dir, "loan"),
                                        read_table(spark, base_dir, "partner"))


SINGLE_LOAN_PARTNERS_SQL = """
SELECT p.id, count(*)::BIGINT AS loan_count
FROM loan l LEFT JOIN partner p ON l.partner_id = p.id
GROUP BY p.id HAVING count(*) = 1
"""

LOAN_PAGE_PREFIX = "https://www.example.invalid/lend/"


def expired_loan_urls(spark: SparkSession, base_dir: str, prefix: str = LOAN_PAGE_PREFIX,
                      n: int = 5) -> DataFrame:
    return reports.expired_loan_urls(read_table(spark, base_dir, "loan"), prefix, n)


EXPIRED_LOAN_URLS_SQL = f"""
SELECT id, '{LOAN_PAGE_PREFIX}' || id::VARCHAR AS url
FROM loan WHERE status = 'expired' ORDER BY id LIMIT 5
"""
