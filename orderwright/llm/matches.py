"""Positions of all matches of a pattern in a text, as SQL expressions."""

from __future__ import annotations

SPAN = "struct<start: int, end: int, value: string, before: string>"
#: Matches folded at a time; a fold copies its result at each step, so long ones are cut up.
_BLOCK = 64


def quoted(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def matches(text: str, pattern: str) -> str:
    """SQL for the array of non-overlapping matches, leftmost first: start, end, value and the
    text ``before``, up to the match before it. Positions are in code points, ends exclusive.

    Splitting at a pattern gives the text between its matches, so their lengths add up to
    positions. A text without a match costs one search."""
    sql, none = quoted(pattern), f"cast(array() as array<{SPAN}>)"
    pieces = f"arrays_zip(split({text}, {sql}, -1), regexp_extract_all({text}, {sql}, 0))"
    blocks = f"transform(array({pieces}), p -> transform(sequence(0, size(p) - 1, {_BLOCK}), i -> slice(p, i + 1, {_BLOCK})))[0]"
    span = "named_struct('start', t.at + length(m.`0`), 'end', t.at + length(m.`0`) + length(m.`1`), 'value', m.`1`, 'before', m.`0`)"
    block = f"""aggregate(block, named_struct('at', s.at, 'spans', {none}), (t, m) -> named_struct(
        'at', t.at + length(m.`0`) + coalesce(length(m.`1`), 0), 'spans', if(m.`1` is null, t.spans, array_append(t.spans, {span}))))"""
    return f"""case when {text} rlike {sql} then aggregate({blocks},
        named_struct('at', 0, 'spans', cast(array() as array<array<{SPAN}>>)),
        (s, block) -> transform(array({block}), r -> named_struct('at', r.at, 'spans', array_append(s.spans, r.spans)))[0],
        s -> flatten(s.spans)) else {none} end"""
