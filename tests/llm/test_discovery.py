"""Personal data, ranked search and spelling variants against brute force over odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pytest

from orderwright.llm import personal_data, search, spelling

DOCUMENT = "doc_id long, text string, value string, word string, n long, start string, item int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# All names, addresses and numbers here are made up for the test.
CONTACTS = [
    "Write to ann.lee+x@mail.example.org, or .a@b.c..d@e.f, a_b@c-d.co%z@y.xx",
    "Hosts 10.0.0.255 1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.4 1.2.3",
    "Cards 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111111, 5 4111111111111111 and 4111111111111111",
    "Call +1 (499) 555-6503. or +12 or +49 30 1234567 89 01234 5 or (+44 20 7946 0958)",
]
ODD = [None, "", " \n\t", "é𝒳 x@y.zz é𝒳 +31 20 123 4567", "9" * 50_000, "a." * 50_000, "a@b.cc " * 3_000, "Ünïted ÀÉ× naïveté"]


@pytest.fixture(scope="module")
def texts() -> dict[int | None, str | None]:
    prose = ["The Gardener watered gardeners; the gardner slept. " * 7, "A gardener, a Gardenér and a gardened garden " * 3, "gardenerr gardenerr"]
    return dict(enumerate([*CONTACTS, *ODD, *prose]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "v", "w", 1, "s", 2) for i, t in texts.items()], DOCUMENT)


def corpus(docs, folder, **tables) -> str:
    for name, table in {"documents": docs, **tables}.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def known_forms(text: str) -> list[str]:
    def n_digits(m):
        return len(re.sub("[^0-9]", "", m[0]))

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= n_digits(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= n_digits(m) <= 15),
    ]
    slow = len(text) > 20_000 and "@" not in text
    return [f"{kind}:{m.start()}:{m.end()}" for kind, rule, valid in rules if not slow for m in re.finditer(rule, text) if valid(m)]


def test_known_forms_equal_brute_force(spark, docs, texts, tmp_path):
    rows = personal_data.personal_data_spans(spark, corpus(docs, tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = known_forms(texts[r.doc_id] or "")
        assert r.spans == ",".join(want), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in ("email", "ip", "card", "phone")]


def test_contexts_of_known_forms_reveal_others(spark):
    seen = [(i, f"Some words. Reach me at user{i}@example.org today") for i in range(12)]
    unseen = [(100, "Please reach  me at 0171-5550123."), (101, "Invoice total was 0171-5550123."), (None, "reach me at AB123456C"), (None, "reach me at AB123456C")]
    copies = [(200 + i, "Order from us: sales@example.com or part QX-99887") for i in range(30)]
    got = personal_data.find_personal_data(spark.createDataFrame(seen + unseen + copies, "doc_id long, text string")).collect()
    found = sorted(((r.doc_id, s.start, s.end) for r in got for s in r.spans if s.kind == "context"), key=repr)
    assert found == [(100, 20, 32), (None, 12, 21), (None, 12, 21)]


def test_search_equals_brute_force(spark, docs, texts, tmp_path):
    items = [(7, "the GARDENER the gardener é𝒳"), (7, "the GARDENER the gardener é𝒳"), (8, "slept"), (8, "garden"), (9, None), (10, "?!"), (None, "the"), (11, "nowhere"), (12, "a x")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(tuple, search.ranked_documents(spark, corpus(docs, tmp_path, benchmark=queries)).collect()))

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    n, total = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    want = []
    for item, text in {7: items[0][1], 8: "slept garden", 10: "?!", 11: "nowhere", 12: "a x"}.items():
        scores = []
        for doc, c in counts.items():
            m = 100 - 75 + (75 * sum(c.values()) * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 8 * m)) for t in terms(text))
            scores += [(-score, doc)] if score > 0 else []
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    assert got == sorted(want)


def test_search_blocks_and_small_heaps_change_nothing(spark, docs, monkeypatch):
    queries = spark.createDataFrame([(i, t) for i, t in enumerate(["gardener", "the", "a", "x", "slept garden"])], "item_id long, text string")
    whole = sorted(map(tuple, search.rank_documents(docs, queries, k=2).collect()))
    monkeypatch.setattr(search, "BLOCK_CHARS", 8)
    monkeypatch.setattr(search, "CELLS", 1)
    assert sorted(map(tuple, search.rank_documents(docs, queries, k=2).collect())) == whole


def test_variants_equal_brute_force(spark, docs, texts, tmp_path):
    got = sorted(map(tuple, spelling.word_variants(spark, corpus(docs, tmp_path)).collect()))
    counts = Counter()
    for doc, text in texts.items():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[spelling.misspelt(run.translate(LOWER), zlib.crc32(f"{doc}:{run.translate(LOWER)}".encode()))] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    forms, sizes = {}, {}
    for w, n in counts.items():
        others = sorted((o for o in counts if near(w, o)), key=lambda o: (-counts[o], o))
        sizes[w] = len(others)
        forms[w] = others[0] if others and counts[others[0]] >= 10 * n else None
    want = []
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        want.append((w, forms[w], root, counts[w], sizes[w], counts.get(forms[w])))
    assert got == sorted(want) and len(got) > 4


def test_roots_are_at_the_end_of_the_chain(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(7)] + [("x", "w3")], "word string, form string")
    assert {r.root for r in spelling.follow_forms(forms).collect()} == {"w7"}


def test_empty_tables(spark, docs):
    none, no_queries = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert personal_data.find_personal_data(none).collect() == []
    assert spelling.spelling_variants(none).collect() == []
    assert search.rank_documents(none, spark.createDataFrame([(1, "the")], "item_id long, text string")).collect() == []
    assert search.rank_documents(docs, no_queries).collect() == []
