"""The jobs over a corpus folder, each compared with a plain computation of the same columns.

The corpus is made up for these tests: running text, copies with and without edits, shared lines
and passages, an item of the benchmark, and null, empty and very long texts.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderwright.llm import decontamination, fingerprints, line_dedup, near_duplicates, packing, secrets, token_files

WHITE = " \t\n\v\f\r"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def items():
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("abdeiklmnorstu"), 5)) for _ in range(400)]
    return {"b": " ".join(rng.choice(words, 25)), "a": "Seven, short words: an item of IT", "c": None, "d": "", "e": "¿ ?!"}


@pytest.fixture(scope="module")
def corpus(items):
    """Texts by doc_id."""
    rng = np.random.default_rng(12)
    words = np.array(["".join(rng.choice(list("abcdefghilmnoprstuéß𝒳"), rng.integers(1, 9))) for _ in range(900)])
    plain = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(40)]
    copies = [plain[i] for i in (0, 1, 1)] + [f"{plain[i]} {words[i]}" for i in range(2, 12)]
    shared = [f"{p}\n  {'Read MORE'} \x0b\n{p[:30]}\n\nread more" for p in plain[12:24]] + ["READ more\r\n" + plain[25]]
    passages = [f"{plain[30]}. {items['b'].upper()} {plain[31]}", f"x {' '.join(items['b'].split()[3:14])}", f"{items['a']}!", "an item of it"]
    # The credentials are made up.
    secret = ["Password: 'hunter2hunter2' token=abc API-key = k.1_2/3 api_key:= abcdef1 secret : abc.def", f"AKIA{'Z9' * 9} {'0af' * 9}g {'a' * 23}"]
    odd = [None, "", "", " ", "\n\n", WHITE, "a", "A\xa0b c", "<|endoftext|> and </s><s>", "word " * 30_000, "x" * 70_000, "\U0001f600" * 7]
    texts = plain + copies + shared + passages + secret + odd
    return dict(zip((int(i) for i in rng.permutation(5 * len(texts))), texts))


@pytest.fixture(scope="module")
def folder(spark, corpus, items, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "x", 1) for i, t in corpus.items()]
    spark.createDataFrame(rows, "doc_id long, text string, row string, n long").repartition(5).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def collected(df, *columns):
    """Tuples of ``columns`` by doc_id, one for each document."""
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def hexdigest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_lines(spark, corpus, folder):
    lines = {i: (t or "").split("\n") for i, t in corpus.items()}
    key = lambda line: lower(line.strip(WHITE))
    held = Counter(k for x in lines.values() for k in {key(line) for line in x})
    common = {k for k, n in held.items() if k and n >= 10}
    assert common == {"read more"}
    kept = {i: [line for line in x if key(line) not in common] for i, x in lines.items()}
    want = {i: (len(x), len(x) - len(kept[i]), hexdigest("\n".join(kept[i]))) for i, x in lines.items()}
    assert collected(line_dedup.line_dedup_digests(spark, folder), "n_lines", "n_dropped", "kept_sha256") == want


def token_ids(name: str, corpus, end: int):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in corpus.items()}


def test_token_files(spark, corpus, folder):
    ids, start, want = token_ids("byte_bpe_50k.json", corpus, 2), 0, {}
    for i in sorted(ids):
        want[i] = (start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])
    assert collected(token_files.token_file_digests(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_packing(spark, corpus, folder):
    ids = token_ids("word_bpe_49k.json", corpus, 0)
    want = {(i, k // 2048): (k, len(x[k : k + 2048]), zlib.crc32(x[k : k + 2048].tobytes())) for i, x in ids.items() for k in range(0, len(x), 2048)}
    rows = packing.packed_pieces(spark, folder).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 2048) + 1


def test_secrets_with_a_known_form(spark, corpus, folder):
    patterns = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    want = {}
    for i, text in corpus.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (p, group, least)) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if len(m[group]) >= least]
        counts = Counter(s[2] for s in spans)
        want[i] = (*(counts[k] for k in patterns), hexdigest(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))))
    assert sum(w[0] for w in want.values()) >= 2 and sum(w[1] + w[2] for w in want.values()) >= 2
    assert collected(secrets.secret_spans(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_benchmark_passages(spark, corpus, items, folder):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    windows = {}
    for item, text in items.items():
        w = words(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    want = {}
    for i, text in corpus.items():
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if (held := windows.get(tuple(w[k : k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= held
        want[i] = (len(w), len(hit), len(found), hexdigest(",".join(sorted(found))), bool(hit))
    assert sum(w[4] for w in want.values()) == 3
    assert collected(decontamination.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_near_duplicates(spark, corpus, folder):
    sets = {}
    for i, text in corpus.items():
        w = [x for x in re.split(f"[{WHITE}]+", lower(text or "")) if x]
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    component = {i: i for i in corpus}
    for a, b in combinations(corpus, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    want = {i: (len(sets[i]), component[i], component[i] == i) for i in corpus}
    assert sum(not w[2] for w in want.values()) >= 5
    assert collected(near_duplicates.near_duplicate_documents(spark, folder), "n_shingles", "component_id", "kept") == want


def test_fingerprints(spark, corpus, folder):
    order, want = sorted(corpus, reverse=True), {}
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = corpus[i] or "", corpus[following] or ""
        cut = len(text) // 3
        want[i] = (len(text), hexdigest(text[: len(text) - cut] + other[:cut]))
    rows = fingerprints.edited_text_likeness(spark, folder)
    assert collected(rows, "n_chars", "edited_sha256") == want
    prints = collected(rows, "fingerprint", "near_edited", "near_next")
    by_text = {}
    for i, (found, *near) in prints.items():
        assert by_text.setdefault(corpus[i] or "", found) == found and all(0 <= x <= 1 for x in near)
