"""Language identification with unigram pieces, summed over all segmentations of a word.

Each language gives every piece of a fixed public vocabulary a probability. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass over its
characters computes. The piece probabilities come from expectation maximisation over the
words of labelled texts, where a backward pass gives each piece its expected count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.support import map_rows, saved

UNKNOWN = "und"
SAMPLE_DOCUMENTS = 4000
SAMPLE_WORDS = 100_000
# Runs of letters longer than this are scored in slices; nothing of a text is left out.
WORD_CHARS = 32
ROUNDS = 2
_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def letter_words(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text, long runs in slices."""
    words = _LETTERS.findall((text or "").lower())
    if any(len(w) > WORD_CHARS for w in words):
        words = [w[i:i + WORD_CHARS] for w in words for i in range(0, len(w), WORD_CHARS)]
    return words


def vocabulary_pieces(path: str) -> list[str]:
    """All pieces of letters of a sentencepiece model file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", "").lower() for i in range(len(model))}
    return sorted(p for p in pieces if _LETTERS.fullmatch(p))


def _hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` characters in each row."""
    width = codes.shape[1] - length + 1
    out = np.zeros((len(codes), max(0, width)), np.uint64)
    for i in range(length if width > 0 else 0):
        out = _mixed(out, codes[:, i:i + width])
    return out


def _mixed(hashed: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The hashes of runs that go on with one more character."""
    out = (hashed ^ codes) * np.uint64(0x9E3779B97F4A7C15)
    return out ^ (out >> np.uint64(29))


@dataclass
class PieceModel:
    """Languages with their prior and piece probabilities; column 0 is the unknown letter."""

    languages: list[str]
    prior: np.ndarray
    keys: np.ndarray  # sorted hashes of the pieces
    probability: np.ndarray  # languages x (1 + pieces)
    piece_chars: int = WORD_CHARS  # length of the longest piece

    def _pieces(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each piece length, the piece number at each place of each word; -1 for none."""
        found, hashed = [], np.zeros_like(codes)
        for length in range(1, min(self.piece_chars, codes.shape[1]) + 1):
            hashed = _mixed(hashed[:, :codes.shape[1] - length + 1], codes[:, length - 1:])
            at = np.minimum(np.searchsorted(self.keys, hashed), len(self.keys) - 1)
            known = (self.keys[at] == hashed) & (codes[:, length - 1:] > 0)
            missing = np.where(codes[:, length - 1:] > 0, 0, -1) if length == 1 else -1
            found.append(np.where(known, at + 1, missing))
        return found

    def forward(self, codes: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Piece numbers, and the probability of each prefix by place, word and language."""
        pieces = self._pieces(codes)
        table = np.vstack([self.probability.T, np.zeros(len(self.languages))])  # row -1: none
        ahead = np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
        ahead[0] = 1
        for end in range(1, codes.shape[1] + 1):
            for length in range(1, min(end, self.piece_chars) + 1):
                piece = pieces[length - 1][:, end - length]
                if len(rows := np.flatnonzero(piece >= 0)):
                    ahead[end, rows] += ahead[end - length, rows] * table[piece[rows]]
        return pieces, ahead

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        out = np.empty((len(words), len(self.languages)))
        for rows, codes, lengths in _by_length(words):
            ahead = self.forward(codes)[1]
            out[rows] = np.log(np.maximum(ahead[lengths, np.arange(len(rows))], np.finfo(float).tiny))
        return out

    def expected_counts(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece by language; ``counts`` has a column per language."""
        total = np.zeros_like(self.probability)
        table = np.vstack([self.probability.T, np.zeros(len(self.languages))])
        for rows, codes, lengths in _by_length(words):
            pieces, ahead = self.forward(codes)
            behind = np.zeros_like(ahead)
            whole = np.arange(len(rows))
            behind[lengths, whole] = 1
            weight = counts[rows] / ahead[lengths, whole]
            for start in range(codes.shape[1] - 1, -1, -1):
                for length in range(1, min(codes.shape[1] - start, self.piece_chars) + 1):
                    piece = pieces[length - 1][:, start]
                    if not len(some := np.flatnonzero(piece >= 0)):
                        continue
                    tail = table[piece[some]] * behind[start + length, some]
                    behind[start, some] += tail
                    used = ahead[start, some] * tail * weight[some]
                    for k in range(len(self.languages)):
                        total[k] += np.bincount(piece[some], used[:, k], total.shape[1])
        return total


def _by_length(words: list[str], at_once: int = 20_000):
    """Words as rows of character codes, words of similar length together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(order), at_once):
        rows = order[start:start + at_once]
        width = int(lengths[rows[-1]])
        padded = np.array([words[i] for i in rows], dtype=f"<U{width}")
        yield rows, padded.view("<u4").reshape(len(rows), width).astype(np.uint64), lengths[rows]


def fit(labelled: DataFrame, vocabulary: str, sample_documents: int = SAMPLE_DOCUMENTS,
        sample_words: int = SAMPLE_WORDS, rounds: int = ROUNDS) -> PieceModel | None:
    """Learn piece probabilities from ``text`` and ``lang`` of labelled documents.

    The model is fitted on about ``sample_documents`` different texts of each language, those
    with the smallest hash, and on their ``sample_words`` most frequent words per language.
    Copies of a text count once there; priors count all rows. Rows without a text or language are left out.
    Returns None if nothing is left.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    found = known.groupBy("lang").agg(F.count("*"), F.count_distinct(F.xxhash64("text"))).collect()
    sizes, texts = {r[0]: r[1] for r in found}, {r[0]: r[2] for r in found}
    if not sizes:
        return None
    languages = sorted(sizes)
    # Uniform hashes below a bound give the wanted sample size without sorting any language.
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(1.0, sample_documents / texts[k]))])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / F.lit(1_000_003)
    sample = known.where(place < F.element_at(share, F.col("lang"))).withColumn(
        "_hash", F.xxhash64("text")).dropDuplicates(["lang", "_hash"])

    def make():
        def count(batch: pa.RecordBatch) -> dict:
            seen = pd.DataFrame({"lang": batch["lang"].to_pylist(),
                                 "word": [letter_words(t) for t in batch["text"].to_pylist()]})
            seen = seen.explode("word").dropna().groupby(["lang", "word"]).size().reset_index(name="n")
            return {c: seen[c].tolist() for c in ("lang", "word", "n")}

        return count

    counts = saved(map_rows(sample, make, "lang string, word string, n bigint").groupBy(
        "lang", "word").agg(F.sum("n").alias("n")), "language-words")
    frames = [counts.where(F.col("lang") == k).orderBy(F.desc("n"), "word").limit(sample_words)
              for k in languages]
    seen = pd.concat([f.toPandas() for f in frames])
    table = seen.pivot_table(index="word", columns="lang", values="n", fill_value=0)
    table = table.reindex(columns=languages, fill_value=0)

    pieces = vocabulary_pieces(vocabulary)
    hashed = np.array([_hashes(np.array([[ord(c) for c in p]], np.uint64), len(p))[0, 0]
                       for p in pieces], np.uint64)
    start = np.full((len(languages), len(pieces) + 1), 1 / (len(pieces) + 1))
    model = PieceModel(languages, np.log([sizes[k] / sum(sizes.values()) for k in languages]),
                       np.sort(hashed), start, max(map(len, pieces)))
    for _ in range(rounds if len(table) else 0):
        used = model.expected_counts(list(table.index), table.to_numpy(float)) + 0.1
        model.probability = used / used.sum(axis=1, keepdims=True)
    return model


def identify(docs: DataFrame, model: PieceModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id``, ``text``).

    The score is the posterior probability of the predicted language, from the whole text.
    Null texts, texts without a letter, and all texts when nothing was learned get ``und``
    with score 0. Equal languages are settled by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value

        def predict(batch: pa.RecordBatch) -> dict:
            texts = [letter_words(t) for t in batch["text"].to_pylist()] if model else []
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            languages, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if sizes.sum():
                words = [w for t in texts for w in t]
                numbers, distinct = pd.factorize(np.array(words, dtype=object))
                by_word = model.word_scores(list(distinct))
                doc = np.repeat(np.arange(len(texts)), sizes)
                total = np.stack([np.bincount(doc, by_word[numbers, k], len(texts))
                                  for k in range(len(model.languages))], axis=1) + model.prior
                share = np.exp(total - total.max(axis=1, keepdims=True))
                best = share.argmax(axis=1)
                for i in np.flatnonzero(sizes):
                    languages[i] = model.languages[best[i]]
                    scores[i] = 1 / share[i].sum()
            return {"doc_id": batch["doc_id"].cast(pa.int64()), "lang_pred": languages,
                    "score": scores}

        return predict

    return map_rows(docs.select("doc_id", "text"), make,
                    "doc_id bigint, lang_pred string, score double")
