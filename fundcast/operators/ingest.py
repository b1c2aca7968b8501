"""Turning raw snapshot listings and detail responses into loan, lender and borrower rows.

All steps are column expressions, explodes, aggregates and joins, so a load of any
size runs as a few shuffles keyed by loan id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.parse import (is_bad_timestamp, payments_text, point_coordinates,
                                      wall_time, whole_amount)
from fundcast.operators.ranking import ordinal_within
from fundcast.schemas import LOAN_TABLE

DATE_FIELDS = ["posted_date", "funded_date", "planned_expiration_date", "terms.disbursal_date"]

# Order in which competing detail rows for one loan are tried: earliest file, then the
# earliest fetch, then the earliest request batch.
WINNER_ORDER = ["file_index", "fetched_at", "batch"]


def has_loan_id(id_col: Column) -> Column:
    return id_col.isNotNull() & (id_col != 0)


def rejection_reason(details: DataFrame) -> Column:
    """Why a detail row cannot be loaded, or NULL when it can (first match wins)."""
    bad_date = None
    for field in DATE_FIELDS:
        cond = is_bad_timestamp(F.col(field))
        bad_date = cond if bad_date is None else (bad_date | cond)
    reason = (F.when(~has_loan_id(F.col("id")), F.lit("missing_id"))
              .when(bad_date, F.lit("bad_timestamp")))
    if "_corrupt_record" in details.columns:
        reason = F.when(F.col("_corrupt_record").isNotNull(), F.lit("unparseable_json")) \
            .otherwise(reason)
    return reason


def quarantine(details: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split detail rows into (good rows, rejected rows with a ``reason``)."""
    tagged = details.withColumn("reason", rejection_reason(details))
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    rejects = tagged.where(F.col("reason").isNotNull())
    return good, rejects


def flatten_loans(details: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 33-column loan record of each detail row with a loan id (repeats stay),
    followed by the row's ``batch``, ``fetched_at`` and the columns ``keep``."""
    lat, lon = point_coordinates(F.col("location.geo.type"), F.col("location.geo.pairs"))
    english = F.get(F.filter(F.col("description.texts"), lambda t: t["language"] == "en"), 0)
    tag_names = F.transform(F.col("tags"), lambda t: t["name"])
    record = {
        "id": F.col("id"),
        "name": F.col("name"),
        "funded_amount": whole_amount(F.col("funded_amount")),
        "funded_date": wall_time(F.col("funded_date")),
        "status": F.col("status"),
        "planned_expiration_date": wall_time(F.col("planned_expiration_date")),
        "posted_date": wall_time(F.col("posted_date")),
        "sector": F.col("sector"),
        "activity": F.col("activity"),
        "loan_amount": whole_amount(F.col("loan_amount")),
        "lender_count": F.col("lender_count"),
        "location_country_code": F.col("location.country_code"),
        "location_country": F.col("location.country"),
        "location_town": F.col("location.town"),
        "location_geo_level": F.col("location.geo.level"),
        "location_geo_type": F.col("location.geo.type"),
        "location_geo_lat": lat,
        "location_geo_long": lon,
        "partner_id": F.col("partner_id"),
        "bonus_credit_eligibility": F.col("bonus_credit_eligibility"),
        "description_en": english["text"],
        "use_text": F.col("use"),
        "tag_text": F.coalesce(F.array_join(tag_names, " "), F.lit("")),
        "terms_disbursal_amount": whole_amount(F.col("terms.disbursal_amount")),
        "terms_disbursal_currency": F.col("terms.disbursal_currency"),
        "terms_disbursal_date": wall_time(F.col("terms.disbursal_date")),
        "terms_loan_amount": whole_amount(F.col("terms.loan_amount")),
        "terms_loss_liability_currency_exchange": F.col("terms.loss_liability.currency_exchange"),
        "terms_loss_liability_nonpayment": F.col("terms.loss_liability.nonpayment"),
        "terms_repayment_term": F.col("terms.repayment_term"),
        "journal_totals_entries": F.coalesce(F.col("journal_totals.entries"), F.lit(0)),
        "file_index": F.col("file_index"),
        "payments": payments_text(F.col("payments")),
    }
    cols = [record[f.name].cast(f.dataType).alias(f.name) for f in LOAN_TABLE.fields]
    return (details.where(has_loan_id(F.col("id")))
            .select(*cols, F.col("batch"), F.col("fetched_at"), *(keep or [])))


def shown_values() -> Column:
    """``shown``: the main values of a detail row, which decide between rows of one request."""
    lat, lon = point_coordinates(F.col("location.geo.type"), F.col("location.geo.pairs"))
    english = F.get(F.filter(F.col("description.texts"), lambda t: t["language"] == "en"), 0)
    tags = F.coalesce(F.array_join(F.transform("tags", lambda t: t["name"]), " "), F.lit(""))
    return F.struct("status", whole_amount(F.col("loan_amount")), wall_time(F.col("posted_date")), lat, lon,
                    tags, english["text"], F.size("borrowers")).alias("shown")


def explode_borrowers(details: DataFrame) -> DataFrame:
    """One row per borrower element of each detail row with a loan id, in list order."""
    return (details.where(has_loan_id(F.col("id")))
            .select(F.col("id").alias("loan_id"), "file_index",
                    F.inline(F.col("borrowers")))
            .select("loan_id", "first_name", "last_name", "pictured", "gender", "file_index"))


def explode_lenders(snapshots: DataFrame) -> DataFrame:
    """Distinct (loan_id, lender_id) pairs of snapshot listings, keeping the file of the
    first listing by (file_index, position). The de-duplication is an aggregate, so a
    lender on most loans is combined per partition before any shuffle."""
    pairs = (snapshots.where(has_loan_id(F.col("id")))
             .select(F.col("id").alias("loan_id"), "file_index", "position",
                     F.explode(F.col("lender_ids")).alias("lender_id"))
             .where(F.col("lender_id").isNotNull()))
    first = (pairs.groupBy("loan_id", "lender_id")
             .agg(F.min(F.struct("file_index", "position")).alias("first")))
    return first.select("lender_id", "loan_id", F.col("first.file_index").alias("file_index"))


def winning_rows(candidates: DataFrame, existing_ids: DataFrame | None) -> DataFrame:
    """Per loan id not in ``existing_ids``: the candidate row first by WINNER_ORDER, plus
    ``copies``, the number of candidate rows with that id.

    The choice is one ``min`` over a struct led by the ordering keys, which Spark
    combines per partition before the shuffle, so a loan fetched many times costs one
    row per partition. Exact repeats tie and are identical, so any of them may win.
    """
    if existing_ids is not None:
        candidates = candidates.join(existing_ids.select(F.col("id").alias("id")), "id",
                                     "left_anti")
    payload = [c for c in candidates.columns if c not in WINNER_ORDER and c != "id"]
    ranked = candidates.groupBy("id").agg(
        F.min(F.struct(*WINNER_ORDER, *payload)).alias("w"),
        F.count(F.lit(1)).alias("copies"))
    return ranked.select("id", "w.*", "copies")


def new_loan_keys(details: DataFrame, loan: DataFrame) -> DataFrame:
    """Which good detail rows add a new loan: the winner per new id and its copies."""
    good, _ = quarantine(details)
    cands = good.select("id", *WINNER_ORDER)
    return winning_rows(cands, loan.select("id")).select("id", "file_index", "batch",
                                                         "fetched_at", "copies")


def snapshot_detail_pairs(snapshots: DataFrame, details: DataFrame) -> DataFrame:
    """Each listing with the number of detail rows returned for it in the same file."""
    per_key = (details.where(F.col("id").isNotNull())
               .groupBy(F.col("id").alias("_id"), F.col("file_index").alias("_file"))
               .agg(F.count(F.lit(1)).alias("detail_rows"),
                    F.min("fetched_at").alias("first_fetched_at")))
    listed = snapshots.where(has_loan_id(F.col("id"))).select("file_index", "position", "id")
    joined = listed.join(per_key, (listed["id"] == per_key["_id"])
                         & (listed["file_index"] == per_key["_file"]), "left")
    return joined.select("file_index", "position", "id",
                         F.coalesce(F.col("detail_rows"), F.lit(0)).alias("detail_rows"),
                         "first_fetched_at")


def load_reconciliation(details: DataFrame, loan: DataFrame) -> DataFrame:
    """Per file of the detail input: rows kept as new loans, duplicates and rejects."""
    tagged = details.withColumn("_reason", rejection_reason(details))
    per_file = tagged.groupBy("file_index").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("_reason").isNotNull()).alias("rejected"))
    good = tagged.where(F.col("_reason").isNull()).select("id", *WINNER_ORDER)
    kept = (winning_rows(good, loan.select("id")).groupBy("file_index")
            .agg(F.count(F.lit(1)).alias("kept")))
    out = per_file.join(kept, per_file["file_index"].eqNullSafe(kept["file_index"]), "left") \
        .select(per_file["file_index"], "input_rows",
                F.coalesce(F.col("kept"), F.lit(0)).alias("kept"), "rejected")
    return out.select("file_index", "input_rows", "kept",
                      (F.col("input_rows") - F.col("kept") - F.col("rejected")).alias("duplicate"),
                      "rejected")


def request_manifest(snapshots: DataFrame, base: str, batches: int = 100) -> DataFrame:
    """Cut each file's listed ids (position order) into ``batches`` near-equal runs, the
    first runs one larger, and build one request address per non-empty run."""
    listed = snapshots.where(F.col("id").isNotNull()).select("file_index", "position", "id")
    numbered = ordinal_within(listed, ["file_index"], ["position"],
                              F.floor(F.col("position") / 4096), "ordinal")
    sizes = listed.groupBy("file_index").agg(F.count(F.lit(1)).alias("n"))
    q = F.floor(F.col("n") / batches)
    r = F.col("n") % batches
    i = F.col("ordinal") - 1
    big = r * (q + 1)
    batch = F.when(i < big, F.floor(i / (q + 1))).otherwise(r + F.floor((i - big) / q))
    placed = numbered.join(sizes, "file_index").withColumn("batch", batch.cast("int"))
    grouped = placed.groupBy("file_index", "batch").agg(
        F.sort_array(F.collect_list(F.struct("position", F.col("id").cast("string").alias("t"))))
        .alias("items"))
    ids = F.array_join(F.transform(F.col("items"), lambda x: x["t"]), ",")
    return grouped.select("file_index", "batch", F.size("items").alias("id_count"),
                          F.concat(F.lit(base), ids, F.lit(".json")).alias("url"))
