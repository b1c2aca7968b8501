"""Toxicity scores from a weighted lexicon, matched after undoing common disguises.

Texts are folded first: look-alike letters and digits become the Latin letters they stand
for, and letters of scripts without spaces become words of their own. An Aho-Corasick
automaton then finds all lexicon entries at word starts in one pass.
Phrases in which an entry is harmless take its weight back, and the sum is set in relation
to the length of the text.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.llm.support import in_small_batches, map_rows, saved

SAMPLE_DOCUMENTS = 4000
MIN_STEM, MAX_STEM = 4, 10
MAX_RUN = 4
MIN_DOCUMENTS = 5
MIN_RATIO = 9

# Letters that look like Latin ones, and digits and signs used in their place.
LOOKS_LIKE = dict(zip("авгеёзіјкмнорѕтухԁһԛԝαβεηικνορτυχω", "abreesijkmhopstyxdhqwabeniknoptuxw"))
STANDS_FOR = dict(zip("013457@$!", "oieastasi"))
# Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Han.
_UNSPACED = "[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u9fff\U00020000-\U0003ffff]"
_RUN = re.compile(f"(?:{_UNSPACED} )+")


class _Folding(dict):
    """Translation table that works out each character once: letters fold, others become blanks."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = STANDS_FOR.get(char) or LOOKS_LIKE.get(char) or char
        base = "".join(c for c in unicodedata.normalize("NFKD", char) if not unicodedata.combining(c))
        base = "".join(LOOKS_LIKE.get(c, c) for c in base.lower())
        self[code] = base if base.isalpha() else "" if unicodedata.category(chr(code)) in (
            "Cf", "Mn") else " "
        if re.search(_UNSPACED, self[code]):
            self[code] = f" {' '.join(base)} "
        return self[code]


_FOLD = _Folding()


def folded(text: str | None) -> str:
    """The text in plain lower-case letters, one blank before and after every word."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


@dataclass
class Lexicon:
    """Entries with their weights, harmless phrases, and the rate that marks a text.

    An entry is the beginning of a word or, with a blank at its end, one or more whole words.
    ``threshold`` is the weight per word (to the power of ``length_power``) at which a text
    is as likely toxic as not.
    """

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    threshold: float = 0.05
    length_power: float = 0.5

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight, ()))
        for phrase in self.exceptions:
            text = folded(phrase)
            inner = [i for i in range(len(text)) for s in self.weights if text.startswith(f" {s}", i)]
            found.add_word(text, (len(text), 0.0, tuple(inner)))
        if self.weights or self.exceptions:
            found.make_automaton()
        return found


def matches(automaton: ahocorasick.Automaton, text: str) -> dict[int, tuple[float, int]]:
    """Weight and end by place of each entry in a folded text, exceptions removed.

    Of entries that overlap, the first counts.
    """
    found: dict[int, tuple[float, int]] = {}
    spared = set()
    for end, (length, weight, inner) in automaton.iter(text) if len(automaton) else ():
        start = end - length + 1
        if inner or not weight:
            spared.update(start + i for i in inner)
        else:
            found[start] = max((weight, end), found.get(start, (0.0, 0)))
    kept, free = {}, 0
    for start in sorted(found.keys() - spared):
        if start >= free:
            kept[start] = found[start]
            free = found[start][1]
    return kept


def rate(automaton: ahocorasick.Automaton, text: str | None, length_power: float) -> float:
    """The summed weights of a text in relation to its number of words."""
    text = folded(text)
    found = matches(automaton, text)
    return sum(w for w, _ in found.values()) / max(1, text.count(" ") - 1) ** length_power if found else 0.0


def _entries(text: str | None) -> set[str]:
    """What could be an entry: word beginnings, short words, and runs of letters without spaces."""
    text = folded(text)
    words = set(text.split())
    found = {w[:n] for w in words for n in range(MIN_STEM, min(len(w), MAX_STEM) + 1)}
    found |= {f"{w} " for w in words if len(w) < MIN_STEM}
    for run in _RUN.findall(text):
        found.update(run[i:i + 2 * n] for n in range(2, MAX_RUN + 1) for i in range(0, len(run) - 2 * n + 1, 2))
    return found


def _parts(entry: str) -> set[str]:
    """The entry and all shorter ones that are found wherever it is."""
    if not entry.endswith(" "):
        return {entry[:n] for n in range(MIN_STEM, len(entry) + 1)}
    words = entry.split()
    return {" ".join(words[i:j]) + " " for i in range(len(words)) for j in range(i + 1, len(words) + 1)}


def _counted(sample: DataFrame, make_counter, wanted: Column) -> dict[str, tuple[int, int]]:
    """Toxic and clean documents of the sample that hold each ``wanted`` term of its texts."""
    def make():
        terms_of = make_counter()

        def count(batch: pa.RecordBatch) -> dict:
            seen = (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[toxic].update(terms_of(text))
            terms = list(seen[0].keys() | seen[1].keys())
            return {"term": terms, "toxic": [seen[1][t] for t in terms],
                    "clean": [seen[0][t] for t in terms]}

        return count

    counts = map_rows(sample, make, "term string, toxic bigint, clean bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return {r["term"]: (r["toxic"], r["clean"]) for r in counts.where(wanted).collect()}


def balanced_sample(labelled: DataFrame, key: str, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """About ``sample_documents`` rows of each label in ``toxic``, chosen by the hash of ``key``."""
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    share = {k: min(1.0, sample_documents / sizes.get(k, 1)) for k in (0, 1)}
    place = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / F.lit(1_000_003)
    return labelled.where(place < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))


def fit(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> Lexicon:
    """Learn a lexicon from ``text`` and ``toxic`` (0 or 1) of labelled documents.

    It is fitted on about ``sample_documents`` documents of each label, chosen by the hash
    of their text. Word beginnings, short words and, in scripts without spaces, runs of up to
    four letters become entries if toxic documents hold them at least nine times as often as
    clean ones, weighted by that ratio; of entries that hold each other the one that tells
    most stays. Entries with a neighbouring word that occur only in clean documents become
    exceptions. Rows without text or label are left out; with none left,
    or only one label, the lexicon is empty.
    """
    known = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)")
    sample = saved(balanced_sample(known, "text", sample_documents), "toxicity-sample")
    totals = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon({})

    def ratio(toxic, clean):
        return (toxic + 0.5) / (totals[1] + 1) / ((clean + 0.5) / (totals[0] + 1))

    counts = _counted(sample, lambda: _entries, (F.col("toxic") >= MIN_DOCUMENTS)
                      & (ratio(F.col("toxic"), F.col("clean")) >= MIN_RATIO))
    gain = {s: n[0] * math.log(ratio(*n)) for s, n in counts.items()}
    weights: dict[str, float] = {}
    taken: set[str] = set()  # entries and all of their parts
    for entry in sorted(gain, key=lambda s: (-gain[s], -len(s) if s.endswith(" ") else len(s), s)):
        parts = _parts(entry)
        if entry not in taken and not parts & weights.keys():
            weights[entry] = math.log(ratio(*counts[entry]))
            taken |= parts
    lexicon = Lexicon(weights)

    def pair_counter():
        automaton = lexicon.automaton()

        def pairs(text: str) -> set[str]:
            text = folded(text)
            found = set()
            for start, (_, end) in matches(automaton, text).items():
                before, after = text[max(0, start - 80):start].split(), text[start:start + 160].split()
                size = len(text[start:end + 1].split())
                if start >= 1 and before:
                    found.add(" ".join([before[-1], *after[:size]]))
                found.update([" ".join(after[:size + 1])] if len(after) > size else [])
            return found

        return pairs

    lexicon.exceptions = set(_counted(
        sample, pair_counter, (F.col("clean") >= MIN_DOCUMENTS) & (F.col("toxic") == 0)))
    lexicon.threshold = _best_threshold(sample, lexicon)
    return lexicon


def _best_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """The rate that separates the sample's labels with the fewest errors."""
    found = sample.select("toxic", rates(sample.sparkSession, lexicon, F.col("text")).alias("rate")).toPandas()
    found = found.sort_values("rate", kind="stable")
    values, toxic = found["rate"].to_numpy(), found["toxic"].to_numpy()
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate(
        [np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    cuts = np.flatnonzero(np.concatenate([[False], np.diff(values) > 0, [True]]))
    best = cuts[np.argmin(errors[cuts])]
    below, above = values[best - 1], values[best] if best < len(values) else values[-1] * 2
    return max(float(below + above) / 2, 1e-6)


def rates(spark: SparkSession, lexicon: Lexicon, text: Column) -> Column:
    """The rate of each text, as a column that any table with texts can use."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value.automaton()
        for texts in batches:
            yield pd.Series([rate(automaton, t, shared.value.length_power) for t in texts], dtype=float)

    return score(text)


def toxicity(docs: DataFrame, lexicon: Lexicon, name: str = "toxicity") -> DataFrame:
    """Add a toxicity score from 0 to 1 to every row of ``docs``, from its whole ``text``.

    0.5 is the lexicon's threshold. Null and empty texts, and texts without a match, score 0.
    """
    rate_of = rates(in_small_batches(docs).sparkSession, lexicon, F.col("text"))
    return docs.withColumn("_rate", rate_of).withColumn(
        name, F.col("_rate") / (F.col("_rate") + lexicon.threshold)).drop("_rate")
