"""Personal data in texts, and the terms that would give it away.

Addresses and numbers are found by pattern. For the words of the texts that hold them,
co-occurrence over the corpus tells how much a word reveals: the pointwise mutual information
of word and protected value, as a share of the value's own information. Words above a
threshold are treated like the value itself, wherever they stand. Everything is DataFrame
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import saved

CONTEXT_CHARS = 80
MIN_CONTEXTS = 3
DISCLOSURE = 0.95

# The patterns of personal data, in the order in which kinds are listed. A match may only
# start where a run of its characters starts or the last match ended, which finds the same
# matches without trying every place of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
# Words that can be names: short ones must start with a capital, or have no case.
_WORD = (r"[\p{L}\p{M}]{3,}+|[\p{Lu}\p{Lo}](?<![\p{L}\p{M}].)[\p{L}\p{M}]?+(?![\p{L}\p{M}])")
_SPANS = "array<struct<start: int, kind: int, end: int, value: string>>"


def _located(text: Column, matches: Column, pattern: Column | str, kind: int) -> Column:
    """Spans of a pattern's matches; positions add up from the texts between matches."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.filter(found, lambda s: s["value"].isNotNull())


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.sequence(F.lit(1), F.length(digits))
    doubled = F.transform(places, lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
                          * (2 - i % 2))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    n = F.length(digits)
    parts = F.split(span["value"], r"\.")
    small = F.forall(parts, lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
        parts, lambda p: F.right(p, F.lit(3)).try_cast("int") <= 255)
    return (F.when(span["kind"] == 1, small).when(span["kind"] == 2, n.between(12, 19) & _luhn(digits))
            .when(span["kind"] == 3, n.between(9, 15)).otherwise(True))


def with_base_spans(docs: DataFrame, name: str = "spans") -> DataFrame:
    """Add the spans of all patterns in ``text``, by start and kind; null text has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("*", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_{k}")
                               for k, p in PATTERNS.items()])
    spans = [F.when(F.size(f"_{k}") > 0, F.filter(_located(text, F.col(f"_{k}"), p, i), _valid))
             .otherwise(F.array().cast(_SPANS)) for i, (k, p) in enumerate(PATTERNS.items())]
    return found.withColumn(name, F.array_sort(F.concat(*spans))).drop(*[f"_{k}" for k in PATTERNS])


def _masked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of its spans, so that all other places stay the same."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def blank(state: Column, span: Column) -> Column:
        begin = F.greatest(state["at"], span["start"])
        end = F.greatest(state["at"], span["end"])
        parts = F.array(F.substring(text, state["at"] + 1, begin - state["at"]), F.repeat(F.lit(" "), end - begin))
        return F.struct(end.alias("at"), F.concat(state["parts"], parts).alias("parts"))

    return F.aggregate(spans, start, blank, lambda s: F.concat(
        F.concat_ws("", s["parts"]), F.substring(text, s["at"] + 1, F.length(text))))


def _forms(text: Column) -> Column:
    """The distinct words of a text as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_remove(F.array_distinct(F.split(F.lower(F.array_join(_forms(text), " ")), " ")), "")


def _mention(text: Column, span: Column) -> Column:
    """The value of a span as ``entity``, with its surroundings hashed and the words in them."""
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    after = F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS))
    around = F.substring(text, first + 1, span["end"] - span["start"] + 2 * CONTEXT_CHARS)
    return F.struct(F.concat_ws(":", span["kind"], F.lower(span["value"])).alias("entity"),
                    F.xxhash64(around).alias("context"),
                    _words(F.concat_ws(" ", before, after)).alias("near"))


def disclosing_terms(docs: DataFrame, key: Column, threshold: float = DISCLOSURE,
                     min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """Pairs of ``entity`` and ``term`` whose co-occurrence in documents gives the entity away.

    With p(e) the share of documents that hold the entity and p(e|t) its share among
    documents with the term, a pair discloses 1 - log p(e|t) / log p(e) of the entity's
    information. Counts cover all documents and whole texts; pairs need ``min_contexts``
    different contexts. A word beside the entity has each of its surroundings as a context,
    one elsewhere in the text has one for the whole text. ``key`` tells documents apart.

    A page can list thousands of values, so not every word of a text meets every value: words
    in too many documents to disclose a value, or too few to have enough contexts away from
    it, are left out first, and one of the values that the same documents hold stands for all.
    """
    marked = with_base_spans(docs.select("doc_id", "text")).where(F.size("spans") > 0)
    holders = saved(marked.select(
        key.alias("key"), _words(_masked(F.col("text"), F.col("spans"))).alias("words"),
        F.transform("spans", lambda s: _mention(F.col("text"), s)).alias("mentions")), "disclosure-contexts")
    mentions = holders.select("key", F.inline("mentions"))
    total = docs.count()
    # No word can have more contexts with an entity than the entity has itself.
    entities = saved(mentions.groupBy(F.col("entity").alias("_entity")).agg(
        F.count_distinct("key").alias("holding"), F.count_distinct("context").alias("contexts"),
        F.expr("struct(bit_xor(distinct key), min(key), max(key))").alias("documents"))
        .where((F.col("contexts") >= min_contexts) & (F.col("holding") < total)).withColumn(
            "least_share", F.pow(F.col("holding") / F.lit(max(total, 1)), F.lit(1 - threshold))), "recurring-entities")
    recurring = saved(mentions.join(entities.select("_entity"), F.col("entity") == F.col("_entity"), "left_semi"),
                      "recurring-mentions")

    words = holders.select("key", F.explode("words").alias("term"))
    every = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("seen"))
    seen = saved(every.join(words.select("term").distinct(), F.col("word") == F.col("term"), "left_semi"), "words-seen")

    chosen = entities.groupBy("documents", "holding", "least_share").agg(
        F.max_by("_entity", F.struct("contexts", "_entity")).alias("_entity"))
    anywhere = recurring.join(chosen, F.col("entity") == F.col("_entity")).groupBy(
        F.col("key").alias("_key"), "entity", (F.col("holding") / F.col("least_share")).alias("most")).agg(
        F.min("context").alias("context"))
    away = words.join(seen.where(F.col("seen") >= min_contexts), F.col("term") == F.col("word")).join(
        anywhere, (F.col("key") == F.col("_key")) & (F.col("seen") <= F.col("most")))
    beside = recurring.select("key", "entity", "context", F.explode("near").alias("term"))
    pairs = beside.union(away.select("key", "entity", "context", "term")).groupBy("entity", "term").agg(
        F.count_distinct("context").alias("contexts"), F.count_distinct("key").alias("both")).where(
        F.col("contexts") >= min_contexts)
    given = F.least(F.col("both") / F.col("seen"), F.lit(1.0))
    return (pairs.join(seen, F.col("term") == F.col("word")).join(entities, F.col("entity") == F.col("_entity"))
            .where(given >= F.col("least_share")).select("entity", "term"))


def _term_spans(text: Column, base: Column, forms: Column) -> Column:
    """Spans of all places outside of ``base`` where one of the words ``forms`` stands."""
    letter = r"[\p{L}\p{M}]"
    pattern = F.concat(F.lit(f"(?<!{letter})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{letter})"))
    rest = _masked(text, base)
    found = _located(rest, F.regexp_extract_all(rest, pattern, F.lit(0)), pattern, len(PATTERNS))
    return F.transform(found, lambda s: s.withField("value", F.lower(s["value"])))


def with_spans(docs: DataFrame, threshold: float = DISCLOSURE, min_contexts: int = MIN_CONTEXTS,
               name: str = "spans") -> DataFrame:
    """Add the spans (start, kind, end, value) of all personal data and of disclosing terms as ``name``.

    Takes any table with ``doc_id`` and ``text`` and keeps its rows and other columns. Disclosing
    terms are marked wherever they stand, also in documents without the value they disclose.
    Positions count code points from 0, the end exclusive; ``kind`` is a place in ``KINDS``.
    Null and empty texts have no spans; repeated rows get equal ones.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    terms = saved(disclosing_terms(docs, key, threshold, min_contexts).select("term").distinct(), "disclosing-terms")
    words = docs.select(key.alias("_key"), F.explode(_forms(F.col("text"))).alias("_form"))
    forms = saved(words.join(terms, F.lower("_form") == F.col("term"), "left_semi").groupBy("_key").agg(
        F.collect_set("_form").alias("_forms")), "disclosing-words")
    both = with_base_spans(docs, "_base").withColumn("_text_key", key).join(
        forms, F.col("_text_key") == F.col("_key"), "left")
    extra = F.when(F.col("_forms").isNotNull(), _term_spans(F.col("text"), F.col("_base"), F.col("_forms")))
    every = F.array_sort(F.concat("_base", F.coalesce(extra, F.array().cast(_SPANS))))
    return both.withColumn(name, every).drop("_base", "_text_key", "_key", "_forms")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with personal data generalised to its kind and disclosing terms removed."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    labels = F.array(*[F.lit(f"<{k.upper()}>") for k in PATTERNS], F.lit(""))

    def cut(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        label = F.when(span["start"] >= state["at"], F.element_at(labels, span["kind"] + 1)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["parts"], F.array(kept, label)).alias("parts"))

    whole = F.aggregate(spans, start, cut, lambda s: F.concat(
        F.concat_ws("", s["parts"]), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
