"""Explicit schemas of the raw inputs and the stored tables.

Raw JSON is never read with schema inference: amounts are declared as doubles
(some carry a half) and dates as strings (some end in 'Z', some are not dates),
so nothing is silently lost at read time and bad values can be quarantined.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()
_NTZ = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One element of a snapshot file's ``loans_lenders`` list.
SNAPSHOT_ENTRY = _struct(("id", _L), ("lender_ids", T.ArrayType(_S)))

# A snapshot file: {"loans_lenders": [...]}.
SNAPSHOT_FILE = _struct(("loans_lenders", T.ArrayType(SNAPSHOT_ENTRY)))

BORROWER = _struct(("first_name", _S), ("last_name", _S), ("gender", _S), ("pictured", _B))

# One loan of a detail response.
LOAN_DETAIL = _struct(
    ("id", _L), ("name", _S), ("status", _S), ("sector", _S), ("activity", _S), ("use", _S),
    ("loan_amount", _D), ("funded_amount", _D), ("lender_count", _I), ("partner_id", _L),
    ("posted_date", _S), ("funded_date", _S), ("planned_expiration_date", _S),
    ("bonus_credit_eligibility", _B),
    ("location", _struct(("country_code", _S), ("country", _S), ("town", _S),
                         ("geo", _struct(("level", _S), ("type", _S), ("pairs", _S))))),
    ("description", _struct(("languages", T.ArrayType(_S)),
                            ("texts", T.ArrayType(_struct(("language", _S), ("text", _S)))))),
    ("tags", T.ArrayType(_struct(("name", _S)))),
    ("terms", _struct(("disbursal_amount", _D), ("disbursal_currency", _S),
                      ("disbursal_date", _S), ("loan_amount", _D), ("repayment_term", _I),
                      ("loss_liability", _struct(("currency_exchange", _S),
                                                 ("nonpayment", _S))))),
    ("journal_totals", _struct(("entries", _I))),
    # Kept as raw JSON text: declaring a JSON array field as STRING keeps its text.
    ("payments", _S),
    ("borrowers", T.ArrayType(BORROWER)),
)

# Detail rows as stored after fetching: request coordinates, then the loan fields.
LOAN_DETAILS_TABLE = T.StructType(
    [T.StructField("file_index", _I, True), T.StructField("batch", _I, True),
     T.StructField("fetched_at", T.TimestampType(), True)] + list(LOAN_DETAIL.fields))

LOAN_SNAPSHOTS_TABLE = _struct(("file_index", _I), ("position", _I), ("id", _L),
                               ("lender_ids", T.ArrayType(_S)))

# The 33 columns of the stored loan table, in table order.
LOAN_TABLE = _struct(
    ("id", _L), ("name", _S), ("funded_amount", _L), ("funded_date", _NTZ), ("status", _S),
    ("planned_expiration_date", _NTZ), ("posted_date", _NTZ), ("sector", _S), ("activity", _S),
    ("loan_amount", _L), ("lender_count", _I), ("location_country_code", _S),
    ("location_country", _S), ("location_town", _S), ("location_geo_level", _S),
    ("location_geo_type", _S), ("location_geo_lat", _D), ("location_geo_long", _D),
    ("partner_id", _L), ("bonus_credit_eligibility", _B), ("description_en", _S),
    ("use_text", _S), ("tag_text", _S), ("terms_disbursal_amount", _L),
    ("terms_disbursal_currency", _S), ("terms_disbursal_date", _NTZ), ("terms_loan_amount", _L),
    ("terms_loss_liability_currency_exchange", _S), ("terms_loss_liability_nonpayment", _S),
    ("terms_repayment_term", _I), ("journal_totals_entries", _I), ("file_index", _I),
    ("payments", _S),
)

LOAN_LENDER_TABLE = _struct(("lender_id", _S), ("loan_id", _L), ("file_index", _I))

LOAN_BORROWER_TABLE = _struct(("loan_id", _L), ("first_name", _S), ("last_name", _S),
                              ("pictured", _B), ("gender", _S), ("file_index", _I))

PARTNER_TABLE = _struct(("id", _L), ("name", _S), ("status", _S), ("country_code", _S),
                        ("start_date", _NTZ), ("delinquency_rate", _D))

TABLES = {
    "loan": LOAN_TABLE,
    "loan_lender": LOAN_LENDER_TABLE,
    "loan_borrower": LOAN_BORROWER_TABLE,
    "loan_snapshots": LOAN_SNAPSHOTS_TABLE,
    "loan_details": LOAN_DETAILS_TABLE,
    "partner": PARTNER_TABLE,
}

# The scored table read by every evaluation operator.
SCORED = _struct(("id", _L), ("model", _S), ("label", _I), ("score", _D))
