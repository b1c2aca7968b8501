"""Text and feature jobs: tokens, IDF, TF-IDF, bigrams, target encodings, the feature
table, median imputation and z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.text import english_stop_words, space_word_count, tokens
from fundcast.operators import features, profile, text
from fundcast.plans.exploration import LABELLED_SPLIT_SQL, labelled_view
from fundcast.session import work_folder

ENGINEERED = ["already_disbursed", "percentage_women", "sector_percent_expired",
              "activity_percent_expired", "country_percent_expired", "country_total_loans",
              "description_word_count", "tag_max_idf", "tag_min_idf"]

IMPUTED = ["loan_amount", "latitude", "longitude", "borrower_count", "terms_repayment_term",
           "percentage_women", "sector_percent_expired", "activity_percent_expired",
           "country_percent_expired", "country_total_loans", "tag_max_idf", "tag_min_idf",
           "description_word_count"]

KNN_COLUMNS = ["loan_amount", "latitude", "longitude"]


def _train(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("split") == "train")


def funded_tag_idf_table(labelled: DataFrame) -> DataFrame:
    """IDF of tag tokens over the funded training loans."""
    docs = _train(labelled).where(F.col("label") == 0)
    return text.inverse_document_frequency(text.document_tokens(docs, F.col("tag_text")),
                                           docs.count())


def tag_extremes(labelled: DataFrame) -> DataFrame:
    idf = funded_tag_idf_table(labelled)
    return text.idf_extremes(text.document_tokens(labelled, F.col("tag_text")), idf, labelled)


def feature_frame(labelled: DataFrame, activity_key: str = "activity") -> DataFrame:
    """Every labelled view row with the nine engineered columns."""
    return features.engineer_features(labelled, _train(labelled), tag_extremes(labelled),
                                      activity_key)


def idf_of(labelled: DataFrame, column: str, stop_words: list[str] | None = None) -> DataFrame:
    """IDF of the terms of ``column`` over the training rows."""
    return text.idf_of_texts(_train(labelled), F.col(column), stop_words)


def tfidf_of(labelled: DataFrame, column: str, stop_words: list[str] | None = None) -> DataFrame:
    """TF-IDF of ``column`` for every row, vocabulary and IDF fitted on training rows."""
    documents = labelled.select("id", tokens(F.col(column)).alias("tokens"))
    return text.one_row_per_term(text.weighted_terms(documents, idf_of(labelled, column, stop_words)))


def tokenize_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    view = labelled_view(spark, base_dir)
    return text.token_table(view, {"tag_text": F.col("tag_text"),
                                   "description": F.col("description")})


def funded_tag_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    return funded_tag_idf_table(labelled_view(spark, base_dir))


def tag_idf_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_extremes(labelled_view(spark, base_dir))


def tag_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return tfidf_of(labelled_view(spark, base_dir), "tag_text")


def description_tfidf(spark: SparkSession, base_dir: str,
                      stop_words: list[str] | None = None) -> DataFrame:
    words = english_stop_words() if stop_words is None else stop_words
    return tfidf_of(labelled_view(spark, base_dir), "description", words)


def description_bigram_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return text.bigram_counts(labelled_view(spark, base_dir), F.col("description"))


def description_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    view = labelled_view(spark, base_dir)
    return view.select("id", space_word_count(F.col("description")).alias("description_word_count"))


def group_expiry_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    train = _train(labelled_view(spark, base_dir))
    parts = [features.group_status_stats(train, k).select(F.lit(k).alias("grouping"), "*")
             for k in ("sector", "activity", "country")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_feature_table(spark: SparkSession, frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the feature table (keyed by id) and return it read back."""
    path = folder or work_folder(spark, "loan-features")
    frame.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FEATURE_COLUMNS = ["id", "label", "split", "already_disbursed", "percentage_women",
                   "sector_percent_expired", "activity_percent_expired",
                   "country_percent_expired", "country_total_loans", "description_word_count",
                   "tag_max_idf", "tag_min_idf"]


def loan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = feature_frame(labelled_view(spark, base_dir))
    return write_feature_table(spark, frame).select(*FEATURE_COLUMNS)


def imputed_frame(frame: DataFrame) -> DataFrame:
    """Medians are fitted with one pass over the training rows, then applied to all
    rows; the frame is kept so the fit and the transform read it once."""
    frame = frame.persist()
    return features.impute_medians(_train(frame), frame, IMPUTED)


def median_imputed_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = imputed_frame(feature_frame(labelled_view(spark, base_dir)))
    return frame.select("id", *IMPUTED)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = imputed_frame(feature_frame(labelled_view(spark, base_dir)))
    z = features.standardize(_train(frame), frame, KNN_COLUMNS)
    return z.select("id", *[f"z_{c}" for c in KNN_COLUMNS])


RATE_BINS = [("percentage_women", 0.0, 100.0, 10), ("description_word_count", 0.0, 500.0, 10)]


def binned_expiry_rates(frame: DataFrame) -> DataFrame:
    train = _train(frame)
    parts = [profile.expiry_rate_by_bin(train, f, lo, hi, b) for f, lo, hi, b in RATE_BINS]
    return parts[0].unionByName(parts[1])


def expiry_rate_by_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    return binned_expiry_rates(feature_frame(labelled_view(spark, base_dir)))


def expiry_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.expiry_rate_trend(expiry_rate_by_bin(spark, base_dir))


# DuckDB statements. Tokens: runs of separators become one space, then trim, lower
# and split on a space.
DUCK_TOKEN_CLASS = r'''[,!.$\p{Nd}%&~?()#<>"=/\p{Z}\x09-\x0d\x1c-\x1f\x85-]+'''


def duck_tokens(expr: str) -> str:
    return (f"string_split(lower(trim(regexp_replace(coalesce({expr}, ''), "
            f"'{DUCK_TOKEN_CLASS}', ' ', 'g'))), ' ')")


TOKENIZE_TEXTS_SQL = f"""
SELECT id, 'tag_text' AS source, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS token
FROM (SELECT id, {duck_tokens('tag_text')} AS t FROM ({LABELLED_SPLIT_SQL}))
UNION ALL
SELECT id, 'description', (generate_subscripts(t, 1) - 1)::INTEGER, unnest(t)
FROM (SELECT id, {duck_tokens('description')} AS t FROM ({LABELLED_SPLIT_SQL}))
"""

FUNDED_TAG_IDF_SQL = f"""
WITH docs AS (SELECT id, tag_text FROM ({LABELLED_SPLIT_SQL}) WHERE split = 'train' AND label = 0),
     toks AS (SELECT DISTINCT id, unnest({duck_tokens('tag_text')}) AS token FROM docs)
SELECT token, count(*)::BIGINT AS doc_freq,
       ln((1 + (SELECT count(*) FROM docs)) / (1 + count(*))) + 1 AS idf
FROM toks GROUP BY token
"""

TAG_IDF_EXTREMES_SQL = f"""
WITH idf AS ({FUNDED_TAG_IDF_SQL}),
     v AS (SELECT id, tag_text FROM ({LABELLED_SPLIT_SQL})),
     toks AS (SELECT DISTINCT id, unnest({duck_tokens('tag_text')}) AS token FROM v),
     ext AS (SELECT t.id, max(i.idf) AS mx, min(i.idf) AS mn FROM toks t JOIN idf i USING (token)
             GROUP BY t.id)
SELECT v.id, coalesce(ext.mx, 0.0) AS tag_max_idf, coalesce(ext.mn, 0.0) AS tag_min_idf
FROM v LEFT JOIN ext USING (id)
"""


def tfidf_sql(column: str, stop_words: list[str] | None = None) -> str:
    stop = ""
    if stop_words:
        words = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words)
        stop = f"WHERE token NOT IN ({words})"
    return f"""
WITH v AS (SELECT id, split, {column} AS txt FROM ({LABELLED_SPLIT_SQL})),
     toks AS (SELECT * FROM (SELECT id, split, unnest({duck_tokens('txt')}) AS token FROM v) {stop}),
     n AS (SELECT count(*) AS n FROM v WHERE split = 'train'),
     idf AS (SELECT token, ln((1 + (SELECT n FROM n)) / (1 + count(DISTINCT id))) + 1 AS idf
             FROM toks WHERE split = 'train' GROUP BY token),
     tf AS (SELECT id, token, count(*) AS c FROM toks GROUP BY id, token),
     w AS (SELECT id, token, c * idf AS w FROM tf JOIN idf USING (token))
SELECT id, token, w / sqrt(sum(w * w) OVER (PARTITION BY id)) AS weight FROM w
"""


TAG_TFIDF_SQL = tfidf_sql("tag_text")
DESCRIPTION_TFIDF_SQL = tfidf_sql("description", english_stop_words())

DESCRIPTION_BIGRAM_COUNTS_SQL = f"""
WITH t AS (SELECT id, {duck_tokens('description')} AS t FROM ({LABELLED_SPLIT_SQL}))
SELECT id, bigram, count(*)::BIGINT AS bigram_count
FROM (SELECT id, t[i] || ' ' || t[i + 1] AS bigram
      FROM (SELECT id, t, unnest(range(1, len(t))) AS i FROM t WHERE len(t) >= 2))
GROUP BY id, bigram
"""

DESCRIPTION_WORD_COUNTS_SQL = f"""
SELECT id, (CASE WHEN length(description) > 0 THEN len(string_split(description, ' '))
                 ELSE 0 END)::INTEGER AS description_word_count
FROM ({LABELLED_SPLIT_SQL})
"""

GROUP_EXPIRY_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{k}' AS grouping, {k} AS key_value,
       count(*) FILTER (WHERE label = 1 AND loan_amount IS NOT NULL)::BIGINT AS expired_count,
       count(*) FILTER (WHERE label = 0 AND loan_amount IS NOT NULL)::BIGINT AS funded_count,
       count(loan_amount)::BIGINT AS total_loan_count,
       CASE WHEN count(loan_amount) > 0 THEN
            (count(*) FILTER (WHERE label = 1 AND loan_amount IS NOT NULL))::DOUBLE / count(loan_amount)
       END AS percent_expired
FROM ({LABELLED_SPLIT_SQL}) WHERE split = 'train' AND {k} IS NOT NULL GROUP BY {k}"""
                                         for k in ("sector", "activity", "country"))

LOAN_FEATURES_SQL = f"""
WITH lv AS ({LABELLED_SPLIT_SQL}),
     gs AS ({GROUP_EXPIRY_STATS_SQL}),
     te AS ({TAG_IDF_EXTREMES_SQL})
SELECT lv.id, lv.label, lv.split,
       coalesce(lv.posted_date >= lv.terms_disbursal_date, false) AS already_disbursed,
       CASE WHEN lv.f_borrower_count > 0
            THEN 100.0 * (lv.f_borrower_count::DOUBLE / lv.borrower_count) ELSE 0.0 END
            AS percentage_women,
       s.percent_expired AS sector_percent_expired,
       a.percent_expired AS activity_percent_expired,
       c.percent_expired AS country_percent_expired,
       c.total_loan_count AS country_total_loans,
       (CASE WHEN length(lv.description) > 0 THEN len(string_split(lv.description, ' '))
             ELSE 0 END)::INTEGER AS description_word_count,
       te.tag_max_idf, te.tag_min_idf
FROM lv
LEFT JOIN gs s ON s.grouping = 'sector' AND s.key_value = lv.sector
LEFT JOIN gs a ON a.grouping = 'activity' AND a.key_value = lv.activity
LEFT JOIN gs c ON c.grouping = 'country' AND c.key_value = lv.country
LEFT JOIN te ON te.id = lv.id
"""

MEDIAN_IMPUTED_FEATURES_SQL = f"""
WITH f AS ({LOAN_FEATURES_SQL}),
     lv AS ({LABELLED_SPLIT_SQL}),
     j AS (SELECT lv.loan_amount, lv.latitude, lv.longitude, lv.borrower_count,
                  lv.terms_repayment_term, f.* FROM f JOIN lv USING (id)),
     m AS (SELECT {", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in IMPUTED)}
           FROM j WHERE split = 'train')
SELECT id, {", ".join(f"coalesce({c}::DOUBLE, m_{c}) AS {c}" for c in IMPUTED)}
FROM j, m
"""
