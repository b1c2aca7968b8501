"""Archives, decontamination, near duplicates, personal data and secrets against plain Python."""

import base64
import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundcast.llm import decontamination, personal_data, secret_scan, simhash, warc
from fundcast.llm.components import connected_components

DOCS = "doc_id bigint, text string, lang string, spans string"


def docs_frame(spark, texts, ids=None):
    """Documents with a column whose name an operator also uses."""
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, "en", "x") for i, t in zip(ids, texts)], DOCS)


def random_texts(seed, n, words=40, vocabulary=60):
    rng = random.Random(seed)
    return [" ".join(f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, words))) for _ in range(n)]


def test_archives_round_trip(spark):
    rows = [(1, "http://a/1 x\r\ny", "<p>é</p>"), (2, None, None), (3, "http://a/3", "<p>é</p>"), (4, "u", ""),
            (None, "n", "<p>é</p>"), (6, "long", "x" * 300_000), (7, "crlf", "a\r\n\r\nWARC/1.1\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in warc.read_records(warc.write_archives(pages, archive_bytes=500)).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), digest)
        assert got[page].record_type == "revisit" or got[page].payload == payload
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {3: 1, None: 1, 4: 2}


def test_archives_select_records_and_small_payloads(spark):
    pages = spark.createDataFrame([(i, "u", "same" if i % 2 else str(i)) for i in range(40)],
                                  "page_id bigint, url string, html string")
    index = warc.write_archives(pages, revisit_from_bytes=5)
    got = warc.read_records(index.where("page_id % 10 = 1")).collect()
    assert sorted(r.page_id for r in got) == [1, 11, 21, 31]
    assert {r.record_type for r in got} == {"response"}
    assert warc.read_records(warc.write_archives(pages.limit(0))).count() == 0


def test_reads_are_coalesced():
    places = [(0, 10), (10, 5), (100, 10), (500, 10)]
    assert warc.read_ranges(places, gap=90, most=1000) == [(0, 3, 110), (3, 4, 510)]
    assert warc.read_ranges(places, gap=1000, most=60) == [(0, 2, 15), (2, 3, 110), (3, 4, 510)]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrase_hits(text, items, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words, windows, hit, found = WORD.findall(lower), defaultdict(set), set(), set()
    for item, passage in items:
        w = WORD.findall((passage or "").lower())
        for i in range(max(1, len(w) - size + 1)) if w else ():
            windows[tuple(w[i:i + size])].add(item)
    for i in range(len(words)):
        for n in {len(w) for w in windows}:
            if (key := tuple(words[i:i + n])) in windows and len(key) == n:
                hit.update(range(i, i + n))
                found |= windows[key]
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("query_words", [7, 10_000])
def test_contamination_matches_brute_force(spark, query_words, monkeypatch):
    monkeypatch.setattr(decontamination.find_matches, "__defaults__", (10, 20, query_words))
    texts = random_texts(1, 80, vocabulary=4) + [None, "", "É É-é", "W1 w2,w3;W0", "w1 " * 500]
    items = [("b", texts[3]), ("a", texts[5]), ("c", "w1 w2 w3"), ("d", None), ("e", "..."), ("b", texts[7]),
             ("f", "é é")]
    found = decontamination.contamination(docs_frame(spark, texts), spark.createDataFrame(
        items, "item_id string, text string"), window_words=4).collect()
    assert len(found) == len(texts)
    for row in found:
        assert (row.n_words, row.n_hit, row.item_ids) == phrase_hits(texts[row.doc_id], items, 4)


def test_near_matches_and_empty_tables(spark):
    docs = docs_frame(spark, ["one x two y three z four", "one two three four", "four only", None])
    items = spark.createDataFrame([("p", "one two three four")], "item_id string, text string")
    got = {r.doc_id: (r.item_ids, r.near_item_ids) for r in
           decontamination.contamination(docs, items, window_words=4, near_words=8).collect()}
    assert got == {0: ([], ["p"]), 1: (["p"], []), 2: ([], []), 3: ([], [])}
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert {r.n_hit for r in decontamination.contamination(docs, items.limit(0)).collect()} == {0}


def test_position_sets_cover_every_guaranteed_overlap():
    for shared in range(1, 9):
        sets = [set(s) for s in simhash.position_sets(shared)]
        assert all(any(s <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_fingerprint_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, 2**64 - 1}
    for v in list(values)[:40]:  # chains of close values
        for _ in range(6):
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                v ^= 1 << bit
            values.add(v)
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    close = np.bitwise_count((signed[:, None] ^ signed[None, :]).view(np.uint64)) <= 4
    label = signed.copy()
    while (new := np.array([label[row].min() for row in close])).tolist() != label.tolist():
        label = new
    links = simhash.fingerprint_links(spark.createDataFrame([(int(v),) for v in signed], "fp bigint"), 4)
    got = dict(signed_pair for signed_pair in zip(signed.tolist(), signed.tolist()))
    got |= {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict(zip(signed.tolist(), label.tolist()))


def test_dense_list_gives_few_links():
    values = np.arange(4096, dtype=np.int64)
    links = list(simhash.spanning_links(values, 4))
    assert len(links) == 1 and len(links[0][0]) == 4095


def test_near_duplicates_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [None, "", " \t\n", base, base.upper(), base + " more", "two words", "TWO  words", "other text here now"]
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs_frame(
        spark, texts, [9, 8, 7, 6, 5, 4, 3, 2, None])).collect()}
    assert got == {9: 7, 8: 7, 7: 7, 6: 4, 5: 4, 4: 4, 3: 2, 2: 2, None: None}
    assert simhash.near_duplicates(docs_frame(spark, [])).count() == 0


# All addresses, numbers and credentials below are made up for the tests.
PII = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
       "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
       "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, digits[::-1]))) % 10 == 0


def plain_spans(text):
    for number, (kind, pattern) in enumerate(PII.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256,
                    "card": 12 <= len(digits) <= 19 and luhn(digits or "1"), "phone": 9 <= len(digits) <= 15}[kind]:
                yield m.start(), number, m.end()


def test_personal_data_matches_plain_patterns(spark):
    rng = random.Random(2)
    parts = ["a@b.c", "_d@e.f", "@", ".", "x.y", "1.2.3.4", "300.1.1.1", "001.2.3.0255", "4111 1111 1111 1111", "-", " ",
             "+1 (555) 010-9999", "+12", "é", "𝒳", "4111111111111112", "79927398713", "0" * 12, "\n", "a@b", "5.6.7.8"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(400)]
    texts += [None, "a" * 50_000 + " b@c.de", "1" * 50_000, "a@b.c " * 500]
    for row in personal_data.with_base_spans(docs_frame(spark, texts), "found").collect():
        assert [(s.start, s.kind, s.end) for s in row.found] == sorted(plain_spans(texts[row.doc_id])), row.doc_id


def test_disclosing_terms_are_found_and_removed(spark):
    rng = random.Random(3)
    # An invented person whose surname only occurs beside one address.
    texts = [f"note {i} from kowalczyk at jan.k@example.org about the {w}" for i, w in
             enumerate(["offer", "house", "garden", "river"])]
    texts += ["about the note from nobody at all " + " ".join(rng.choices("abc def ghi".split(), k=5)) for _ in range(60)]
    found = personal_data.with_spans(docs_frame(spark, texts).drop("spans"))
    clean = {r.doc_id: r.clean for r in found.select(
        "doc_id", personal_data.sanitised(found["text"], found["spans"]).alias("clean")).collect()}
    assert clean[1] == "note 1 from  at <EMAIL> about the house"
    assert all(clean[i] == texts[i] for i in range(4, len(texts)))


def test_disclosing_terms_are_removed_wherever_they_stand(spark):
    filler = "and then some more was said about the weather in the valley " * 5
    # An invented person whose surname stands far from the address, or without it.
    texts = [f"Kowalczyk wrote on day {w}, {filler}{w} to jan.kowalczyk@example.org" for w in
             ["one", "two", "three", "four"] for _ in range(6)]
    texts += [f"KOWALCZYK again, {filler}, kowalczyk", "kowalczyks " + filler] + [f"someone wrote on that day {filler}"] * 600
    found = personal_data.with_spans(docs_frame(spark, texts).drop("spans"))
    clean = {r.doc_id: r.clean for r in found.select(
        "doc_id", personal_data.sanitised(found["text"], found["spans"]).alias("clean")).collect()}
    assert clean[0] == f" wrote on day one, {filler}one to <EMAIL>"
    assert clean[24] == f" again, {filler}, "
    assert all(clean[i] == texts[i] for i in range(25, len(texts)))


def test_short_names_disclose_and_columns_survive(spark):
    # An invented person with a surname of two letters.
    texts = [f"Ng wrote on day {w} to li.ng@example.org" for w in ["one", "two", "three", "four"]]
    docs = docs_frame(spark, texts + [f"someone wrote on day {i} to nobody" for i in range(200)])
    found = personal_data.with_spans(docs, name="personal")
    assert found.columns == [*docs.columns, "personal"] and {r.spans for r in found.collect()} == {"x"}
    clean = found.select("doc_id", personal_data.sanitised(found["text"], found["personal"]).alias("clean"))
    assert clean.where("doc_id = 2").first().clean == " wrote on day three to <EMAIL>"


def disclosed(texts, threshold=0.95, min_contexts=3):
    """Terms that give an address away, counted over all documents in plain Python."""
    words, held, contexts = defaultdict(set), defaultdict(set), defaultdict(set)
    for i, text in enumerate(texts):
        values = re.findall(r"\S+@\S+", text)
        for w in set(re.findall(r"[a-z]+", text)):
            words[w].add(i)
        for w in set(re.findall(r"[a-z]+", re.sub(r"\S+@\S+", " ", text))):
            for v in values:
                contexts[v, w].add(i)
        for v in values:
            held[v].add(i)
    return {(v, w) for (v, w), both in contexts.items() if len(both) >= min_contexts
            and len(both) / len(words[w]) >= (len(held[v]) / len(texts)) ** (1 - threshold)}


def test_disclosure_equals_counting_all_pairs(spark):
    rng = random.Random(8)
    texts = []
    for i in range(400):  # invented people, some of whose names stand beside their addresses
        person = rng.randrange(40)
        name = "".join(chr(97 + int(c)) for c in f"{person:04d}")
        parts = [name] * (rng.random() < 0.9) + [f"{name}@example.org"] * (rng.random() < 0.8)
        texts.append(" ".join(parts + [rng.choice(["red", "blue", "green"]) for _ in range(4)] + [chr(97 + c) * 5 for c in
                                                                                               divmod(i, 20)]))
    docs = docs_frame(spark, texts)
    found = personal_data.disclosing_terms(docs, docs["doc_id"]).collect()
    assert {(r.entity.split(":")[1], r.term) for r in found} == disclosed(texts) != set()


def test_long_lists_of_addresses_stay_small(spark):
    # Invented addresses: the same 2,000 in five texts of 3,000 words each.
    listed = " ".join(f"p{i}@example.org" for i in range(2000))
    texts = [f"{' '.join(random_texts(1, 1, 9000, 3000))} {w} {listed}" for w in ("aa", "bb", "cc", "dd", "ee")]
    docs = docs_frame(spark, texts + random_texts(4, 200))
    assert personal_data.disclosing_terms(docs, docs["doc_id"]).count() < 20_000


def test_secrets_follow_assignments():
    text = 'shared = "q8Zr5Wn2Lk7Xv1"\ncolour = "blue-and-green"\ndb_passphrase = shared\nsignature: abc'
    spans = secret_scan.scan_text(text)
    assert [(k, text[a:b]) for a, b, k in spans] == [("literal", "q8Zr5Wn2Lk7Xv1")]
    assert secret_scan.scan_text(None) == secret_scan.scan_text("") == []


def test_secrets_under_long_names_and_among_many_others():
    # Made-up secrets.
    text = f'{"very_" * 60}secret_key = "q8Zr5Wn2Lk7Xv1"'
    assert [text[a:b] for a, b, _ in secret_scan.scan_text(text)] == ["q8Zr5Wn2Lk7Xv1"]
    many = "\n".join(f'token = "q8Zr5Wn2Lk7Xv{i}"\ndb_pwd = "w3Ks8Ym1Pd6Tb{i}"' for i in range(20_000))
    assert len(secret_scan.scan_text(many)) == 40_000


@pytest.mark.parametrize("line", [
    'db_pwd{blanks}= "{value}"', 'db_pwd ={blanks}"{value}"', "db_pwd\t\t:{blanks}{value}",
    'auth_credential: str = "{value}"', "auth_credential:string='{value}'", 'db_pwd: str | None = "{value}"',
    'db_pwd: Optional[Union[str, bytes]] = "{value}"', "const DB_PWD: &'static str = \"{value}\";",
    'var dbPwd string = "{value}"', 'char db_pwd[] = "{value}";', "db_pwd: {value} user = someone",
    "db_pwd: {value}= # padded", 'def f(a: dict[str, int], db_pwd: str = "{value}"):'])
def test_secrets_in_aligned_and_typed_assignments(line):
    text = line.format(blanks=" " * 40, value="q8Zr5Wn2Lk7Xv1")
    assert [text[a:b].rstrip("=") for a, b, _ in secret_scan.scan_text(text)] == ["q8Zr5Wn2Lk7Xv1"]


@pytest.mark.parametrize("size", [100, 30_000, 1_000_000])
def test_long_secrets_weigh_as_much_as_short_ones(size):
    value = base64.b64encode(random.Random(1).randbytes(size)).decode()
    assert secret_scan.scan_text(f'private_key = "{value}"') == [(15, 15 + len(value), "literal")]


def test_known_secret_formats(spark):
    texts = ["TOKEN: abcdefgh12 é AKIA" + "A1" * 6, "paſsword=12345678", "api_key='short' apikey = \"longenough\"",
             "f" * 31 + " " + "0a" * 16 + "Z", "AKIAshort AKIA123", None]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in
           secret_scan.find_secrets(docs_frame(spark, texts)).collect()}
    assert got == {0: [("assign", 0, 17), ("access", 20, 36)], 1: [], 2: [("assign", 16, 36)],
                   3: [("hex", 32, 64)], 4: [], 5: []}


def test_positional_index_keeps_few_large_rows_in_a_row_group(spark):
    make = np.random.default_rng(3)
    texts = [" ".join(map(str, make.integers(0, 10 ** 6, 600_000).tolist())) for _ in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    index = decontamination.build_index(docs)
    assert index.count() == 12
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.inputFiles()]
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 6
