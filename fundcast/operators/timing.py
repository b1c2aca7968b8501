"""Loans in time: what was known when a loan was posted, and how long loans wait for their funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.operators.ranking import running_sums
from fundcast.operators.view import RESOLVED

# What earlier loans are compared by, besides all of them together.
GROUPINGS = {"country": "location_country", "sector": "sector", "activity": "activity", "partner": "partner_id"}


def posting_history(loan: DataFrame) -> DataFrame:
    """Per resolved loan: the earlier loans still open when it was posted, and how those over by then ended.

    Each loan adds one to the open loans when it is posted and moves to the ended ones when it
    ends. A loan then reads the running sums of these changes at its own posting time. Sums run
    hour by hour, so no country, and not even the sum over all loans, is sorted in one task.
    """
    ended = F.when(F.col("status") == "funded", F.col("funded_date")).otherwise(F.col("planned_expiration_date"))
    loans = loan.where(F.col("status").isin(*RESOLVED)).select(
        "id", F.col("posted_date").alias("posted"), ended.alias("ended"),
        (F.col("status") == "expired").cast("bigint").alias("expired"),
        *[F.col(c).cast("string").alias(g) for g, c in GROUPINGS.items()])

    # At one moment, loans that end are counted first (0), then loans look back (1), then new ones open (2).
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    lasts = F.col("ended") > F.col("posted")

    def moment(at: str, turn: int, opened, over, asker=None):
        return F.struct(F.col(at).alias("at"), F.lit(turn).alias("turn"), opened.alias("open"), over.alias("over"),
                        (over * F.col("expired")).alias("expired"),
                        (F.col("id") if asker else F.lit(None).cast("bigint")).alias("id"))

    moments = F.array(moment("posted", 1, none, none, asker=True),
                      F.when(lasts, moment("posted", 2, one, none)).when(~lasts, moment("posted", 2, none, one)),
                      F.when(lasts, moment("ended", 0, -one, one)))
    keys = F.array(F.struct(F.lit("all").alias("grouping"), F.lit("").alias("key")),
                   *[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("key")) for g in GROUPINGS])
    changes = (loans.where(F.col("posted").isNotNull()).select(moments.alias("m"), F.explode(keys).alias("k"))
               .where(F.col("k.key").isNotNull()).select("k.*", F.explode(F.filter("m", lambda m: m.isNotNull())).alias("m"))
               .select("grouping", "key", "m.*"))
    hour = F.unix_date(F.to_date("at")) * 24 + F.hour("at")
    seen = running_sums(changes, ["grouping", "key"], ["at", "turn"], hour, ["open", "over", "expired"])

    def known(grouping: str, value):
        return F.max(F.when(F.col("grouping") == grouping, value))

    share = F.try_divide(F.col("expired"), F.col("over"))
    found = seen.where(F.col("id").isNotNull()).groupBy("id").agg(
        known("all", F.col("open")).alias("open_loans"), known("country", F.col("open")).alias("open_in_country"),
        known("country", F.col("over")).alias("country_past_loans"),
        *[known(g, share).alias(f"{g}_past_expired") for g in GROUPINGS])
    return loans.select("id").join(found, "id", "left").fillna(
        0, ["open_loans", "open_in_country", "country_past_loans"])


def unfunded_curves(loan: DataFrame) -> DataFrame:
    """Per sector and day after posting: the share of loans still unfunded (a Kaplan-Meier estimate).

    ``loan`` has the stored columns and ``fetched_at``, when an open loan was last seen. Expired
    and open loans count as waiting until they were last seen unfunded. Loans are counted per
    day first, so the running product only meets one row per sector and day.
    """
    waiting = F.col("status").isin("expired", "fundraising")
    until = (F.when(F.col("status") == "expired", F.col("planned_expiration_date"))
             .when(F.col("status") == "fundraising", F.col("fetched_at").cast("timestamp_ntz"))
             .otherwise(F.col("funded_date")))
    days = loan.select("sector", F.coalesce(~waiting, F.lit(True)).alias("funded"), "posted_date", until.alias("until"))
    days = days.where(F.col("until") >= F.col("posted_date")).withColumn(
        "day", F.extract(F.lit("DAY"), F.col("until") - F.col("posted_date")).cast("int"))
    counts = days.groupBy("sector", "day").agg(F.count(F.lit(1)).alias("n"), F.count_if("funded").alias("funded"))
    by_day = Window.partitionBy("sector").orderBy("day")
    left = counts.withColumn("at_risk", F.sum("n").over(
        by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return left.withColumn("unfunded_share", F.product(1 - F.col("funded") / F.col("at_risk")).over(
        by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where(F.col("funded") > 0).select(
            "sector", "day", "at_risk", "funded", "unfunded_share")
