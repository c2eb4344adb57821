"""Corpus operators against brute force, exact round trips and hand-made odd rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderwright.llm import decontamination, fingerprints, language_id, line_dedup, near_duplicates, packing, secrets, token_files, toxicity, url_rules
from orderwright.llm.tables import written, written_alone
from orderwright.llm.token_ids import Encoder, tokenizer_definition
from orderwright.session import path_exists

DOCUMENT = "doc_id long, text string, lang string, n_lines long, hits binary, row string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra") for b in ("do", "fi", "gu", "pe", "sta", "to")]


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Ordinary texts, copies, near copies, and odd ones: null, empty, blank, very long."""
    own = {i: f"{prose(i, 60 + i)}\nShared line.\n{prose(100 + i, 20)}" for i in range(12)}
    copy = {20: own[3], 21: own[3] + " end", 22: own[3].upper(), 23: own[4].replace("Shared", "shared")}
    odd = {30: None, 31: "", 32: " \n\t ", 33: "one", 34: "one", 35: prose(7, 30_000), 36: "\n\n", 37: "Ünï\u00a0cödé \u3000 𝒳 x"}
    return {**own, **copy, **odd}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", 1, b"1", "r") for i, t in texts.items()], DOCUMENT)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)


def shingles(text: str | None, k: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    k = min(k, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {i: shingles(t, 5) for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a, b in combinations(sorted(texts), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in got.items() if r.kept} == set(component.values())


def test_near_duplicates_of_odd_rows(spark, no_docs):
    assert near_duplicates.find_near_duplicates(no_docs).count() == 0
    rows = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, "A b  c")], "doc_id long, text string")
    got = near_duplicates.find_near_duplicates(rows).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == {(None, None, True): 1, (1, 1, True): 2, (2, 1, False): 1}


def test_sketches_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = values[:2000], values[200:2200]
    sketch = lambda v: near_duplicates.registers(v)[None, :]
    estimate = near_duplicates.estimated_similarity(sketch(a), sketch(b), np.array([2000.0]), np.array([2000.0]))[0]
    assert abs(estimate - 1800 / 2200) < 0.15
    merged = np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))
    assert (merged == near_duplicates.registers(np.union1d(a, b))).all()


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("least", [2, 10])
def test_repeated_lines_equal_brute_force(docs, texts, least, keep_first):
    key = lambda line: line.strip(" \t\n\v\f\r").lower() if line.isascii() else line
    holders = Counter()
    for t in texts.values():
        holders.update({key(x) for x in (t or "").split("\n")})
    seen, want = set(), {}
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            k = key(line)
            if k == "" or holders[k] < least or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        want[i] = "\n".join(kept)
    reduced = line_dedup.reduced_texts(docs, least, keep_first)
    assert {r.id: r.text for r in reduced.select(F.col("row.doc_id").alias("id"), "text").collect()} == want


def test_runs_that_span_partitions_and_batches():
    """One key in 25 documents, cut anywhere, is dropped whole."""
    docs = np.arange(25)
    for cut in (1, 9, 10, 24):
        found = []
        for part in (docs[:cut], docs[cut:]):
            batches = [pa.RecordBatch.from_arrays([pa.array([5] * len(d)), pa.array(d), pa.array(np.zeros(len(d), np.int32))], ["hash", "doc_id", "position"]) for d in np.array_split(part, 3)]
            found += [r for b in line_dedup._stream_runs(10, False)(batches) for r in b.to_pylist()]
        assert sorted(r["doc_id"] for r in found) == docs.tolist()
        assert sum(r["documents"] for r in found) == 25


def test_first_of_a_run_stays_across_batches():
    """Key 2 lies between others and goes on from batch to batch."""
    rows = [(1, 0), *((2, d) for d in range(25)), (3, 0)]
    for size in (4, 13, 27):
        parts = [rows[i : i + size] for i in range(0, len(rows), size)]
        batches = [pa.RecordBatch.from_arrays([pa.array([h for h, _ in p]), pa.array([d for _, d in p]), pa.array([0] * len(p), pa.int32())], ["hash", "doc_id", "position"]) for p in parts]
        found = [r for b in line_dedup._stream_runs(10, True)(batches) for r in b.to_pylist() if r["settled"]]
        assert sorted(r["doc_id"] for r in found) == list(range(1, 25))


def test_dropping_lines_keeps_columns(docs, no_docs):
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns
    assert line_dedup.without_repeated_lines(no_docs).count() == 0


def test_encoder_equals_whole_text_encoding(texts):
    from tokenizers import Tokenizer

    more = ["  a  b\n\n c\t", "it's  <|endoftext|> x", "a<|endoftext|>b  <|endoftext|><|ENDOFTEXT|>\n", "é è\u00a0 ê", "\u3000 y", "a\x1c b", "x \u0301y", "1 22  333 !! "]
    rows = [t or "" for t in texts.values()] + more
    for name, spaces in (("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)):
        definition = tokenizer_definition(name)
        plain = Tokenizer.from_str(definition)
        want = [e.ids for e in plain.encode_batch(rows, add_special_tokens=False)]
        own = Encoder(definition, spaces)
        for _ in range(2):  # the second time from memory
            assert [x.tolist() for x in own.encode(pa.array(rows))] == want


def test_token_files_give_back_every_id(spark, docs, no_docs, tmp_path):
    definition = tokenizer_definition("byte_bpe_50k.json")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, definition, 2)
    texts = {r.doc_id: r.text for r in docs.collect()}
    start, want = 0, {}
    for doc in sorted(texts):
        ids = np.append(next(Encoder(definition, True).encode(pa.array([texts[doc]], pa.string()))), 2).astype("<u4")
        want[doc] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.token_digests(spark, path).collect()} == want
    token_files.write_token_files(no_docs, str(tmp_path / "none"), definition, 2)
    assert token_files.token_digests(spark, str(tmp_path / "none")).count() == 0


def test_codes_give_single_tokens():
    ids = np.random.default_rng(2).choice([3, 255, 256, 70_000, 2**31], 5000).astype(np.uint32)
    codes = token_files.Shard(token_files.encode_levels(ids))
    assert [codes.token(i) for i in range(0, 5000, 7)] == ids[::7].tolist()
    assert all((codes.tokens(a, b) == ids[a:b]).all() for a, b in ((0, 5000), (511, 513), (1000, 1000), (4999, 5000)))


def test_packing_fills_sequences_without_gaps(docs, no_docs):
    definition = tokenizer_definition("word_bpe_49k.json")
    rows = packing.pack_documents(docs, definition, capacity=100).toPandas()
    assert rows.groupby("doc_id").length.sum().gt(0).all() and set(rows.doc_id) == {r.doc_id for r in docs.collect()}
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 100
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 100) + 1
    assert packing.pack_documents(no_docs, definition).count() == 0
    whole = packing.packed_sequences(docs, definition, capacity=100).toPandas()
    assert sum(map(len, whole.ids)) == rows.length.sum()


@pytest.mark.parametrize("end_id, stored", [(0, "smallint"), (70_000, "int")])
def test_packed_ids_are_whole_however_they_are_stored(docs, end_id, stored):
    definition = tokenizer_definition("word_bpe_49k.json")
    assert packing._ids_type(definition, end_id) == stored
    rows = packing.pack_documents(docs, definition, end_id, capacity=100, with_ids=True).toPandas()
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in rows.itertuples())
    whole = packing.packed_sequences(docs, definition, end_id, capacity=100).toPandas()
    assert sorted(i for ids in whole.ids for i in ids) == sorted(i for ids in rows.ids for i in ids)


def test_tables_written_on_the_way_are_removed(spark):
    on_the_way = []

    def doubled():
        on_the_way.append(written(spark.range(3), "halves"))
        return on_the_way[0].selectExpr("2 * id as id")

    assert sorted(r.id for r in written_alone(doubled, "doubled").collect()) == [0, 2, 4]
    assert not path_exists(spark, on_the_way[0]._jdf.inputFiles()[0])


def test_benchmark_passages_equal_brute_force(spark, docs, texts):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = [(1, " ".join(texts[2].split()[5:25])), (2, "ONE"), (3, None), (4, " . "), (None, "one"), (2, prose(7, 40))]
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    for doc, text in texts.items():
        words, hit, names = split(text), set(), set()
        for name, item in items:
            own = split(item)
            k = min(10, len(own))
            windows = {tuple(own[i : i + k]) for i in range(len(own) - k + 1)} if own and name else set()
            for i in range(len(words) - k + 1):
                if tuple(words[i : i + k]) in windows:
                    hit |= set(range(i, i + k))
                    names.add(str(name))
        assert got[doc] == (len(words), len(hit), sorted(names)), doc


def test_benchmark_in_blocks_gives_the_same(spark, docs, texts, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(texts[i].split()[3:30])) for i in range(6)], "item_id long, text string")
    counts = lambda: {(r.doc_id, r.n_hit, *r["items"]) for r in decontamination.find_benchmark_passages(docs, items).collect()}
    whole = counts()
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 300)
    assert counts() == whole
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages_are_told_apart(spark, no_docs):
    other = str.maketrans("abdefgiklmnoprstu", "uzwaxoyevrcbhjqid")
    rows = [(i, prose(i, 40) if i % 2 else prose(i, 40).translate(other), "lu" if i % 2 else "ki") for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language_id.learn_filters(frame.where("doc_id < 150"))
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(frame, filters).collect()}
    assert all(got[i] == lang for i, _, lang in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "日本")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in language_id.identify_languages(odd, filters).orderBy("doc_id").collect()][:3] == [("und", 0.0)] * 3
    assert language_id.with_known_language(no_docs).count() == 0


def test_toxicity_is_learned_from_confirmed_documents(spark, no_docs):
    toxic = [i % 5 == 0 for i in range(600)]
    # "grumbo" and "snarf" stand for insults; they are made up for the test.
    rows = [(i, prose(i, 50) + (" grumbo" if i % 2 else " snarfel") * t) for i, t in enumerate(toxic)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:400])], "doc_id long, toxic int")
    classifier = toxicity.learn_toxicity(docs.where("doc_id < 400"), labels)
    got = {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(docs, classifier).collect()}
    assert [got[i] for i in range(400, 600)] == toxic[400:]
    empty = toxicity.learn_toxicity(no_docs, labels.limit(0))
    assert 0 <= toxicity.score_toxicity(docs.limit(1), empty).first().score < 0.3


def test_url_rules(spark):
    urls = {
        "https://A.Example.com/en/x?q=1": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "ftp://x.net/es": ("x.net", "/es", None, "allow"),
        "x://net/fr/a#b": ("net", "/fr/a", "net/fr/", "block"),
        "http://b.spam-farm.org/": ("b.spam-farm.org", "/", None, "block"),
        "http://best-casino.co.uk": ("best-casino.co.uk", "", None, "block"),
        "http://mycasinotown.org/": ("mycasinotown.org", "/", None, "allow"),
        "http://news.org/casino/": ("news.org", "/casino/", None, "allow"),
        "http://casino.com/": ("casino.com", "/", "com/", "allow"),
        "http://com:80/": ("com:80", "/", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "x") for u in [*urls, "x://net/fr/a#b"]], "url string, token string")
    rules = url_rules.rule_table(spark, url_rules.SITE_RULES, url_rules.NAME_RULES)
    got = url_rules.judge_urls(rows, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: (r.host, r.path, r["rule"], r.verdict) for r in got} == urls
    assert url_rules.judge_urls(rows.limit(0), rules).count() == 0


def test_secrets(spark):
    # All credentials are made up for the test.
    key = "q7Zt2LmX9vB4kRw8HsN3"
    text = f"é𝒳 PassWord = 'hunter2x' token: abc AKIA{'Q7' * 8} {'0f' * 12} run {key} /usr/{key} {'a' * 30} plainwords"
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(rows).collect()}
    assert got[1] == [("assign", "PassWord = 'hunter2x"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12), ("entropy", key), ("hex", "a" * 30)]
    assert got[2] == got[3] == []


def test_window_entropy_equals_plain_counts(spark):
    values = ["".join(np.random.default_rng(i).choice(list("abcXYZ019"), 20 + 7 * i)) for i in range(6)]
    rows = spark.createDataFrame([(v,) for v in values], "v string").selectExpr("v", f"{secrets.window_entropy('v')} as h").collect()
    for r in rows:
        entropy = lambda w: -sum(c / 20 * np.log2(c / 20) for c in Counter(w).values())
        assert r.h == pytest.approx(max(entropy(r.v[i : i + 20]) for i in range(len(r.v) - 19)))


def test_random_strings_of_each_kind_are_secrets_and_words_are_not(spark):
    # The random strings are made up for the test.
    letters, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = [letters, letters.upper(), letters.upper() + "234567", letters + digits, digits + "ABCDEF", letters + letters.upper() + digits + "+/"]
    rng = np.random.default_rng(7)
    random = ["".join(rng.choice(list(a), n)) for a in alphabets for n in (20, 32) for _ in range(50)]
    words = [
        "Rechtsschutzversicherungsgesellschaften", "internationalization_and_localization", "getElementsByClassNameAndAttribute",
        "state-of-the-art-technology", "anticonstitutionnellement", "docs/reference/configuration/index", "2024-05-01_12-30-00-000000",
    ]
    long = ["".join(rng.choice(list("ACGT"), 300_000)), "".join(rng.choice(list(alphabets[-1]), 300_000))]
    rows = spark.createDataFrame([(i, f"({v})") for i, v in enumerate(random + words + long)], "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(rows).where("size(secrets) > 0").collect()}
    for k in range(0, len(random), 100):
        assert sum(i in found for i in range(k, k + 100)) >= 90
    assert {i for i in found if i >= len(random)} == {len(random) + len(words) + 1}


def test_next_documents_and_fingerprints(docs, texts, no_docs):
    rows = fingerprints.with_next_document(fingerprints.fingerprint_documents(docs), ["text"]).collect()
    order = sorted(texts, reverse=True)
    want = {a: texts[b] or "" for a, b in zip(order, [*order[1:], order[0]])}
    assert {r.doc_id: r.next_text for r in rows} == want
    same = {hashlib.md5(r.text.encode()).digest(): r.signatures for r in rows}
    assert all(same[hashlib.md5(r.text.encode()).digest()] == r.signatures for r in rows)
    assert fingerprints.with_next_document(fingerprints.fingerprint_documents(no_docs), ["text"]).count() == 0


def test_next_documents_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE", 3)
    ids = [int(i) for i in np.random.default_rng(3).choice(10**12, 500, replace=False)] + [-5, 2**62]
    rows = spark.createDataFrame([(i, str(i)) for i in [*ids, None]], "doc_id long, text string")
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_document(rows, ["text"]).where("doc_id is not null").collect()}
    order = sorted(ids, reverse=True)
    last = got.pop(order[-1])  # followed by the row without an id
    assert got == {a: str(b) for a, b in zip(order, order[1:])} and last == "None"


def test_common_words_are_learned_and_texts_without_them_are_covered(spark):
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(list("bcdfgklmnprst"), 6))
    running = [" ".join(f"zu {word()} {word()}" for _ in range(20)) for _ in range(60)]
    lists = [", ".join(word() for _ in range(200)) for _ in range(5)]
    rows = spark.createDataFrame(list(enumerate(running + lists + ["", None])), "doc_id long, text string")
    assert fingerprints.common_words(rows) == ["zu"]
    sizes = {r.doc_id: len(r.signatures) for r in fingerprints.fingerprint_documents(rows).collect()}
    assert all(sizes[i] >= 20 for i in range(60)) and all(sizes[i] >= 8 for i in range(60, 65))
    assert sizes[65] == sizes[66] == 0
    assert fingerprints.common_words(rows.limit(0)) == []


def test_likeness_of_sets(spark):
    score = lambda a, b: spark.sql(f"select {fingerprints.likeness('a', 'b')} from values (cast({a} as array<int>), cast({b} as array<int>)) as t(a, b)").first()[0]
    assert score("array()", "array()") == 1 and score("array()", "array(1)") == 0
    assert score("array(1, 2, 3)", "array(2, 3, 4)") == 0.5
    assert score("array(1)", "sequence(1, 100)") == 0


def test_rows_that_share_an_id_lose_their_own_lines(spark):
    """Two versions of document 1: only the common line goes from each."""
    rows = [(1, "menu\nfirst own\nx"), (1, "second own\nmenu\ny"), *((i, "menu") for i in range(2, 11))]
    got = line_dedup.reduced_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("row.doc_id = 1").collect()
    assert {r.text for r in got} == {"first own\nx", "second own\ny"}


def test_a_document_with_versions_in_two_pieces_counts_once(spark):
    rows = [(i % 9, f"menu\n{i}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert line_dedup.reduced_texts(docs).where("n_dropped > 0").count() == 0
    assert line_dedup.reduced_texts(docs, 9).where("n_dropped = 1").count() == 900


def test_stages_decide_by_row(spark):
    """Rows that share a doc_id, or have none, are judged one by one."""
    item = prose(50, 15)
    own = [prose(60 + i, 60) for i in range(4)]
    rows = [(1, own[0]), (1, own[0] + " end"), (1, own[1]), (None, own[1] + " end"), (None, own[2]), (2, own[3]), (2, f"{prose(70, 30)} {item}"), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda df: sorted(r.text for r in df.collect())
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(decontamination.without_benchmark_passages(docs, benchmark)) == sorted(t for _, t in rows if item not in t)
    unique = near_duplicates.keep_one_of_each(docs.where("doc_id is null or doc_id = 1"))
    assert [t.removesuffix(" end") for t in left(unique)] == sorted([*own[:3], item])
    lines = spark.createDataFrame([(i % 2 or None, f"menu\n{prose(i, 5)}") for i in range(20)], "doc_id long, text string")
    assert line_dedup.without_repeated_lines(lines).where("text like 'menu%'").count() == 1


def test_only_texts_of_no_language_go(spark):
    """Too short texts, unlabelled corpora and unlabelled languages stay; noise goes."""
    noise = "".join(np.random.default_rng(5).choice(list("bcdfghjklmnpqrstvwxz "), 600))  # made up for the test
    other = str.maketrans("abdefgiklmnoprstu", "uzwaxoyevrcbhjqid")
    rows = [(i, prose(i, 60), "lu") for i in range(40)] + [(100 + i, prose(i, 60).translate(other), None) for i in range(40)]
    odd = [(3, "12 + 3", None), (4, None, "lu"), (5, "De.", "lu"), (6, noise, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    want = sorted(t for _, t, _ in [*rows, odd[2]])
    assert sorted(r.text for r in language_id.with_known_language(docs).collect()) == want
    assert sorted(r.text for r in language_id.with_known_language(docs.withColumn("lang", F.lit(None).cast("string"))).collect()) == want
