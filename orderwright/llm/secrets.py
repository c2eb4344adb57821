"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Three patterns find assigned passwords and keys, access key ids and long hexadecimal strings.
Other long strings without white space are candidates. A window slides over each candidate,
and the counts of its characters are carried along: one goes down for the character that leaves,
one up for that which enters, and the Shannon entropy follows from these two. A candidate with a
window as random as its character class can be is a secret, unless it is made of ordinary words
or an allow-list pattern explains it.

Everything is SQL expressions. Positions are in code points, ends exclusive. Texts without a
match of a pattern cost one regular expression search for it.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame, SparkSession

from orderwright.llm.matches import matches, quoted
from orderwright.llm.tables import read_documents, texts_of

WINDOW = 20
#: Windows judged at a time. A random string is known by its first ones, however long it is.
BLOCK = 256
_CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Character classes with the entropy in bits that 98 of 100 random strings of 20 such
#: characters reach.
CLASSES = [
    ("^[^A-Za-z]+$", 9.0),  # numbers and dates are not secrets
    ("^[0-9a-f]+$|^[0-9A-F]+$", 2.95),
    ("^[a-z]+$|^[A-Z]+$", 3.28),
    ("^[a-z0-9]+$|^[A-Z0-9]+$", 3.38),
    ("", 3.6),
]
_HEXADECIMAL = CLASSES[1][0]
#: Long strings that are no secrets: links and paths, placeholders, runs of the alphabet, UUIDs.
ALLOWED = [
    "^//|^(www|https?)|^/[a-z]{2,12}/",
    "(?i)example|placeholder|changeme|your[_-]",
    "(?i)abcdefgh|01234567|(.)\\1{5}",
    "(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
]
#: Letters that hardly ever follow a letter inside words of European languages.
_SELDOM_AFTER = {
    "b": "cdfghkmnpqvwxz", "c": "bdfgjmnpqvwx", "d": "bcfkpqtxz", "f": "bcdghjkmnpqvwxz", "g": "bcdfjkpqvwxz",
    "h": "bcdfgjkpqvxz", "j": "bcdfghjklmnpqrstvwxyz", "k": "bcdfgjmpqvxz", "l": "jqrx", "m": "cdfghjkqrvwxz",
    "n": "qx", "p": "bcdfgjkmnqvwxz", "q": "abcdefghijklmnopqrstvwxyz", "r": "jqx", "s": "jqxz", "t": "dgjkqx",
    "v": "bcdfghjkmnpqstvwxz", "w": "bcfgjkmpqtuvwxz", "x": "bdfghjklmnqrsvwxz", "y": "hjkqvwxyz",
    "z": "bcdfgjknpqrsvx", "i": "jwy", "u": "qwy",
}
#: A letter or digit with an unusual neighbour: such a letter, or a digit next to a letter.
_UNUSUAL = "(?i)" + "|".join(f"{a}(?=[{b}])" for a, b in _SELDOM_AFTER.items()) + "|[a-z](?=[0-9])|[0-9](?=[a-z])"
#: Characters for each unusual neighbour from which a string is no longer made of words.
WORDY = 8

#: kind: (pattern, group that must have a least length, that length), in order of listing.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
#: By how much count * log2(count) grows from each count to the next.
_GAINS = [(n + 1) * log2(n + 1) - (n * log2(n) if n else 0) for n in range(WINDOW)]
#: Candidates consist of characters from "+" to "z".
_FIRST, _LAST = ord("+"), ord("z")


def _blocks(value: str) -> str:
    """SQL for pieces of ``value`` that together hold each of its windows once."""
    return f"regexp_extract_all({value}, '(?=(.{{{WINDOW},{BLOCK + WINDOW - 1}}})).{{1,{BLOCK}}}', 1)"


def _block_entropy(block: str) -> str:
    """The largest entropy in bits of any window of a block.

    The entropy of a window is log2(WINDOW) less the mean weight of its counts, a count's weight
    being count * log2(count). The fold carries the counts, the sum of their weights and the
    least sum of a full window so far. The counts are kept as letters, ``A`` for 0, in a string
    with a place for each character, which is quicker to change than an array.
    """
    place = lambda i: f"ascii(substring({block}, {i}, 1)) - {_FIRST - 1}"
    moves = f"transform(sequence(1, length({block})), i -> named_struct('i', i, 'enters', {place('i')}, 'leaves', if(i > {WINDOW}, {place(f'i - {WINDOW}')}, 0)))"
    gains = f"array({', '.join(f'{g!r}D' for g in _GAINS)})"
    count = lambda at: f"(ascii(substring(s.counts, {at}, 1)) - 65)"
    left = f"if(m.leaves = 0, s.counts, overlay(s.counts placing char(64 + {count('m.leaves')}) from m.leaves))"
    others = f"({count('m.enters')} - int(m.enters = m.leaves))"
    return f"""aggregate({moves},
        named_struct('counts', repeat('A', {_LAST - _FIRST + 1}), 'sum', 0D, 'least', 1000D),
        (s, m) -> named_struct(
            'counts', overlay({left} placing char(66 + {others}) from m.enters),
            'sum', s.sum - if(m.leaves = 0, 0D, {gains}[{count('m.leaves')} - 1]) + {gains}[{others}],
            'least', if(m.i > {WINDOW}, least(s.least, s.sum), s.least)),
        s -> log2({WINDOW}) - least(s.least, s.sum) / {WINDOW})"""


def window_entropy(value: str) -> str:
    """SQL for the largest entropy of any WINDOW characters in a row of a candidate ``value``."""
    return f"array_max(transform({_blocks(value)}, block -> {_block_entropy('block')}))"


def looks_random(value: str) -> str:
    """SQL for whether a candidate ``value`` is a random string."""
    limits = " ".join(f"when {value} rlike {quoted(pattern)} then {limit}D" for pattern, limit in CLASSES)
    allowed = " or ".join(f"{value} rlike {quoted(pattern)}" for pattern in ALLOWED)
    wordy = f"not ({value} rlike {quoted(_HEXADECIMAL)}) and {WORDY} * regexp_count({value}, {quoted(_UNUSUAL)}) < length({value})"
    # No window is more random than all characters of its block in equal shares.
    bound = "log2(size(array_distinct(split(block, ''))))"
    return f"""not ({allowed} or {wordy}) and exists(transform(array(case {limits} end), least ->
        exists({_blocks(value)}, block -> {bound} >= least and {_block_entropy('block')} >= least)), found -> found)"""


def _spans(kind: str, rank: int, pattern: str, value: str = "x.value", least: int = 0) -> str:
    """SQL for all matches of a pattern whose ``value`` has a least length, as spans of a kind."""
    span = f"named_struct('start', x.start, 'rank', {rank}, 'kind', '{kind}', 'end', x.end, 'value', {value})"
    return f"filter(transform({matches('text', pattern)}, x -> {span}), x -> length(x.value) >= {least})"


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, secrets) per document: an array of (start, rank, kind, end, value), by start.

    Kinds are ``assign``, ``access``, ``hex`` and, for random strings that none of these
    overlaps, ``entropy``. A null or empty text has none.
    """
    found = texts_of(docs).selectExpr("doc_id", "coalesce(text, '') as text")
    kinds = ", ".join(
        _spans(kind, i, pattern, f"regexp_extract(x.value, {quoted(pattern)}, {group})" if group else "x.value", least)
        for i, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
    )
    found = found.selectExpr("doc_id", "text", f"concat({kinds}) as known")
    found = found.selectExpr("doc_id", "known", f"{_spans('entropy', len(PATTERNS), _CANDIDATE)} as candidates")
    free = "not exists(known, k -> k.start < c.end and c.start < k.end)"
    return found.selectExpr("doc_id", f"array_sort(concat(known, filter(candidates, c -> {free} and {looks_random('c.value')}))) as secrets")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts by kind, a digest of the pattern matches, and all spans."""
    listed = lambda spans: f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    number = lambda kind: f"cast(size(filter(secrets, x -> x.kind = '{kind}')) as long) as n_{kind}"
    return find_secrets(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *map(number, [*PATTERNS, "entropy"]),
        f"sha2({listed('filter(secrets, x -> x.rank < 3)')}, 256) as base_sha256",
        f"{listed('secrets')} as spans",
    )
