"""Language, toxicity and quality models on planted texts; token packing against exact sums."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from fundcast.llm import bin_packing, jobs, language, quality, token_matrices, toxicity
from fundcast.llm.tokens import WordTokenizer

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", None, "a\x1cb <|endoftext|> don't. é,f ΑΣ Σ. ISN'T! 12,3 日本,語", "x y .́ a,̧b", "A\r\n\tB", "?!, x?!"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def ids_of(texts):
    plain = Tokenizer.from_file(WORDS)
    return [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_cached_tokenizer_equals_plain_one():
    cached = WordTokenizer(WORDS, cached_words=5)
    assert [[*cached.encode(t), 1] for t in ODD] == ids_of(ODD)
    with pytest.raises(ValueError):
        WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_fullest_combination_is_optimal():
    rng = random.Random(1)
    for _ in range(60):
        items = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        room = rng.randrange(1, 60)
        sums = {0}
        for i in items:
            sums |= {s + i for s in sums if s + i <= room}
        chosen = bin_packing.fullest_combination(Counter(items), room)
        assert sum(k * n for k, n in chosen.items()) == max(sums)
        assert all(n <= Counter(items)[k] for k, n in chosen.items())


def test_packed_documents_are_whole_and_gapless(spark):
    rng = random.Random(4)
    texts = ODD + [" ".join(rng.choices(["river", "stone", "light", "Of"], k=rng.randrange(90))) for _ in range(300)]
    pieces = bin_packing.token_pieces(frame(spark, texts), WORDS, capacity=64)
    packed = bin_packing.pack(pieces, capacity=64).toPandas()
    back = {}
    for row in packed.sort_values(["doc_id", "piece"]).itertuples():
        assert row.start == len(back.get(row.doc_id, []))
        back[row.doc_id] = back.get(row.doc_id, []) + np.frombuffer(row.ids, "<u4").tolist()
    assert [back[i] for i in range(len(texts))] == ids_of(texts)
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *np.cumsum(rows["length"])[:-1]] and rows["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= np.ceil(packed["length"].sum() / 64) + 1
    assert bin_packing.pack(pieces.limit(0), capacity=64).count() == 0


def test_best_fit_decreasing_takes_the_tightest_bin():
    rng = random.Random(6)
    lengths, capacity = [rng.randrange(1, 51) for _ in range(300)], 50
    room, expected = [], 0
    for n in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= n]
        if fits:
            room.remove(min(fits))
        expected += not fits
        room.append((min(fits) if fits else capacity) - n)
    bins = token_matrices.best_fit_decreasing(lengths, capacity)
    assert len(bins) == expected and sorted(i for b in bins for i in b) == list(range(300))
    assert max(sum(lengths[i] for i in b) for b in bins) <= capacity


def test_token_matrices_round_trip(spark):
    texts = ODD + ["stone " * 100, "one two three"] * 3
    rows = token_matrices.token_matrices(frame(spark, texts), WORDS, capacity=32, block_tokens=200).collect()
    back = {}
    for row in rows:
        ids = np.frombuffer(row.ids, f"<u{row.id_bytes}")
        assert len(ids) == 32 and not ids[row.n_tokens:].any() and row.cu_seqlens[-1] == row.n_tokens
        assert row.position_resets == row.cu_seqlens[:-1]
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            back.setdefault(doc, {})[start] = ids[a:b].tolist()
    joined = [[x for s in sorted(back[i]) for x in back[i][s]] for i in range(len(texts))]
    assert joined == ids_of(texts)


def test_forward_pass_sums_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    keys = np.array([language._hashes(np.array([[ord(c) for c in p]], np.uint64), len(p))[0, 0] for p in pieces])
    chance = dict(zip(sorted(pieces, key=lambda p: keys[pieces.index(p)]), [0.1, 0.2, 0.3, 0.15, 0.2]))
    model = language.PieceModel(["x"], np.zeros(1), np.sort(keys), np.array([[0.05, *chance.values()]]))

    def total(word):
        return 1.0 if not word else sum(chance.get(word[:n], 0.05 if n == 1 else 0) * total(word[n:])
                                        for n in range(1, len(word) + 1))

    words = ["a", "abab", "bcaba", "aabbaabb"]
    assert np.allclose(np.exp(model.word_scores(words))[:, 0], [total(w) for w in words])


def test_copies_do_not_crowd_out_other_texts(spark):
    """A language with many copies of one text still learns from its other texts."""
    rng = random.Random(3)
    rows = [("zzz " * 20, "en")] * 3000 + [(" ".join(rng.choices(["the", "river", "stone"], k=9)), "en") for _ in range(40)]
    rows += [(" ".join(rng.choices(["der", "fluss", "stein"], k=9)), "de") for _ in range(40)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), PIECES, sample_documents=50)
    english, german = model.word_scores(["river"])[0][[model.languages.index(k) for k in ("en", "de")]]
    assert english > german + 3


def test_long_pieces_count(spark):
    assert "international" in language.vocabulary_pieces(PIECES)
    model = language.fit(spark.createDataFrame([("international", "en")], "text string, lang string"), PIECES)
    assert model.word_scores(["international"])[0, 0] > model.word_scores(["internationam"])[0, 0] + 1


def test_languages_on_held_out_texts(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held = found.where("held_out and lang is not null and lang_pred != 'und'").toPandas()
    assert (held["lang"] == held["lang_pred"]).mean() > 0.95 and held["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "the river and the stone", "en"), (2, "der Fluss und der Stein", "de"),
                                  (3, None, "en"), (4, "123 !", None)], "doc_id bigint, text string, lang string")
    model = language.fit(docs, PIECES)
    odd = frame(spark, ["und der", None, "", "42", "the" * 5000])
    got = [r.lang_pred for r in language.identify(odd, model).orderBy("doc_id").collect()]
    assert got == ["de", "und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify(odd, language.fit(docs.limit(0), PIECES)).collect()} == {"und"}


def planted_toxic(n=400):
    """Invented texts; 'grumblor' stands for a toxic word that is harmless in 'grumblor tree'."""
    rng = random.Random(7)
    plain = ["river", "stone", "light", "garden", "window"]
    for i in range(n):
        words = rng.choices(plain, k=40)
        toxic = i % 4 == 0
        words[5:5] = [rng.choice(["grumblor", "Grumbl0rs", "gruмblоr"]), "you"] if toxic else \
            ["grumblor", "tree"] if i % 20 == 1 else []
        yield " ".join(words), int(toxic)


def test_toxicity_learns_stems_disguises_and_exceptions(spark):
    rows = spark.createDataFrame(list(planted_toxic()), "text string, toxic int")
    lexicon = toxicity.fit(rows, sample_documents=300)
    scored = toxicity.toxicity(rows, lexicon).toPandas()
    assert ((scored["toxicity"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.97
    odd = toxicity.toxicity(frame(spark, [None, "", "​", "river"]), lexicon).toPandas()
    assert (odd["toxicity"] == 0).all()
    assert toxicity.fit(rows.where("toxic = 1")).weights == {}


@pytest.mark.parametrize("toxic, plain, between", [
    ("zug", ["river", "stone", "sun", "zugar", "tea"], " "), ("木火", list("山水木川火田"), ""),
    ("ネコノミミ", list("アイウネコエミ"), "")])
def test_toxicity_learns_short_words_and_unspaced_ones(spark, toxic, plain, between):
    """Harmless words stand for toxic ones in these invented texts."""
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = between.join(rng.choices(plain, k=40)).replace(toxic, "")
        rows.append((words[:60] + between + toxic * (i % 4 == 0) + between + words[60:], int(i % 4 == 0)))
    frame_of = spark.createDataFrame([(t.replace(toxic, "") if not k else t, k) for t, k in rows], "text string, toxic int")
    scored = toxicity.toxicity(frame_of, toxicity.fit(frame_of)).toPandas()
    assert ((scored["toxicity"] >= 0.5) == (scored["toxic"] == 1)).mean() > 0.97


def test_toxicity_on_held_out_documents(spark, sf001):
    found = jobs.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    held = found.where("held_out").toPandas()
    assert (held["predicted"] == held["toxic"]).mean() > 0.9


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    seen, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        repeated |= {i, i + 1, i + 2} if seen[w] > 1 else set()
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_statistics_match_plain_counts(spark):
    rng = random.Random(8)
    parts = ["a", "b", " ", " ", "\n", "\t", "#", "é", "𝒳", " ", "\x0b", "a b c ", "\n\n"]
    texts = [None, "", " ", "x " * 3000] + ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)]
    for r in quality.text_statistics(frame(spark, texts)).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == statistics(texts[r.doc_id])


def test_quality_keeps_prose_and_finds_junk(spark):
    rng = random.Random(9)
    prose = [" ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice(['ver', 'ston', 'ling', 'de'])}"
                      for _ in range(120)) for _ in range(90)]
    junk = [" ".join(f"{w}###$$" for w in t.upper().split()) for t in prose[:10]]
    got = {r.doc_id: r.p_good for r in quality.quality(frame(spark, prose + junk + [None])).collect()}
    assert min(got[i] for i in range(90)) > 0.5 > max(got[i] for i in range(90, 101))
    assert quality.quality(frame(spark, [])).count() == 0


def test_numerals_are_no_letters_and_marks_stay_with_theirs():
    assert language.letter_words("½ ② Ⅷ 12") == []
    assert language.letter_words("हिन्दी ABC") == ["हिन्दी", "abc"]


def test_letters_without_a_latin_double_stay_letters():
    assert toxicity.folded("дебил").split() == [toxicity.folded("дебил").strip()]
