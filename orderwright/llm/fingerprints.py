"""Document fingerprints from the content words that follow common words.

Common words such as "the" are spread evenly over running text but rare in menus and lists. They
are learned from the corpus, as the words that most documents of some size share. Each run of
them is an anchor, and the chain of the next content words is a signature. So that texts without
common words are covered too, one content word in eight, chosen by its hash, is an anchor itself.
A document's fingerprint is the set of its signatures. Sets are filed in partitions by their size,
such that sets more than one partition apart are too different in size to be alike; other pairs
are compared by the Jaccard similarity, unless their sizes alone rule it out.

Everything is SQL expressions and windows.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_documents, texts_of

#: A word is common if at least this share of all documents hold it.
COMMON = 0.05
#: Most words that count as common; those in most documents come first.
MOST_COMMON = 200
#: One content word in so many is an anchor by itself.
SPARSE = 8
#: Content words in a signature.
CHAIN = 2
#: Likenesses below this are reported as 0.
LEAST = 0.05
#: Documents in a range of ids that one task orders, on average.
RANGE = 20_000

_NO_WORD = r"[^\\p{L}\\p{N}]+"


def common_words(docs: DataFrame) -> list[str]:
    """The words that at least COMMON of all documents hold, at most MOST_COMMON of them.

    Words are counted once a document, within each task first. Fewer than 20 documents have no
    common words, since any word would be one.
    """
    found = docs.selectExpr(f"explode(array_distinct(split(lower(text), '{_NO_WORD}'))) as word").where("word <> ''")
    total = docs.count()
    if total * COMMON <= 1:
        return []
    counts = found.groupBy("word").count().where(f"count >= {COMMON * total}")
    return [r.word for r in counts.orderBy(F.desc("count"), "word").limit(MOST_COMMON).collect()]


def signatures(text: str, common: list[str]) -> str:
    """SQL for the sorted distinct signatures (ints) of a text column or expression.

    Words are runs of letters and digits in lower case. The start of a text counts as an anchor,
    so every text with a content word has a signature. Chains at the end are shorter.
    """
    words = f"ltrim(concat(regexp_replace(lower({text}), '{_NO_WORD}', ' '), ' '))"
    # Each common word turns into a mark on the content word after it. Looking words up in a set
    # costs the same however many are common.
    listed = ", ".join(f"'{word}'" for word in common)
    marked = f"replace(array_join(transform(split({words}, ' '), x -> if(x in ({listed}), '#', x)), ' '), '# ', '#')" if common else words
    content = f"split(concat('#', {marked}), ' ')"
    chain = ", ".join(f"ltrim('#', coalesce(get(w, i + {k}), ''))" for k in range(CHAIN))
    signed = f"transform(w, (x, i) -> if(ltrim('#', x) <> '' and (startswith(x, '#') or pmod(hash(x), {SPARSE}) = 0), hash({chain}), null))"
    # The outer transform gives the split words a name, so they are made once.
    return f"array_sort(array_distinct(array_compact(transform(array({content}), w -> {signed})[0])))"


def likeness(a: str, b: str, least: float = LEAST) -> str:
    """SQL for the Jaccard similarity of two signature sets, or 0 where it is under ``least``.

    Two empty sets are alike; an empty and another one are not.
    """
    partition = lambda s: f"floor(ln(size({s})) / {-log(least)})"
    common = f"size(array_intersect({a}, {b}))"
    return f"""case when size({a}) = 0 or size({b}) = 0 then cast(size({a}) = size({b}) as double)
        when abs({partition(a)} - {partition(b)}) > 1 then 0D
        when least(size({a}), size({b})) < {least} * greatest(size({a}), size({b})) then 0D
        else {common} / (size({a}) + size({b}) - {common}) end"""


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` of the document with the next smaller doc_id; after the smallest
    comes the largest. Rows without a doc_id come after all others.

    The ids are cut into ranges at existing ids, the more the more documents there are. Each
    range is ordered by itself, and the document at a cut is also sent to the range above it,
    where it comes last.
    """
    ids = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    total, top = ids[0], ids[1] or 0
    ranges = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // RANGE)
    shares = ",".join(str(i / ranges) for i in range(1, ranges))
    # Long lists are constants read from text, which Spark plans much faster than one item each.
    found = docs.selectExpr(f"percentile_approx(doc_id, cast(split('{shares}', ',') as array<double>), {max(10_000, 10 * ranges)}) as cuts").first()
    cuts = sorted({*(found.cuts or []), top})
    listed = f"cast(split('{','.join(map(str, cuts))}', ',') as array<long>)"
    # How many cuts are below an id, found by halving.
    steps = ", ".join(str(1 << k) for k in reversed(range(len(cuts).bit_length())))
    below = f"aggregate(array({steps}), 0, (n, step) -> if(get({listed}, n + step - 1) < doc_id, n + step, n))"
    placed = docs.withColumn("range", F.expr(below)).selectExpr(
        "*",
        f"""explode(array_compact(array(
            named_struct('range', range, 'guest', 0),
            case when doc_id = {top}L then named_struct('range', 0, 'guest', 2)
                 when get({listed}, range) = doc_id then named_struct('range', range + 1, 'guest', 1) end))) as place""",
    )
    order = "over (partition by place.range order by int(place.guest = 2), doc_id desc nulls last, place.guest)"
    following = placed.selectExpr("*", *(f"lead({c}) {order} as next_{c}" for c in columns))
    return following.where("place.guest = 0").drop("range", "place")


def fingerprint_documents(docs: DataFrame, common: list[str] | None = None) -> DataFrame:
    """(doc_id, text, signatures) per document; a null text is an empty one.

    ``common`` are the words that serve as anchors, by default those of ``docs``. Fingerprints
    can be compared if they were made with the same ones.
    """
    texts = texts_of(docs).selectExpr("doc_id", "coalesce(text, '') as text")
    return texts.withColumn("signatures", F.expr(signatures("text", common_words(texts) if common is None else common)))


def edited_text_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How fingerprints react to edits: each document against itself with its last third taken
    from the next document, and against the next document."""
    docs = read_documents(spark, folder)
    common = common_words(texts_of(docs))
    pairs = with_next_document(fingerprint_documents(docs, common), ["text", "signatures"])
    cut = "cast(floor(length(text) / 3) as int)"
    edited = pairs.withColumn("edited", F.expr(f"concat(substring(text, 1, length(text) - {cut}), substring(next_text, 1, {cut}))"))
    edited = edited.withColumn("edited_signatures", F.expr(signatures("edited", common)))
    shown = lambda s: f"array_join(cast({s} as array<string>), ' ')"
    return edited.selectExpr(
        "doc_id",
        "cast(length(text) as long) as n_chars",
        "sha2(edited, 256) as edited_sha256",
        f"{shown('signatures')} as fingerprint",
        f"{shown('edited_signatures')} as edited_fingerprint",
        f"{likeness('signatures', 'edited_signatures')} as near_edited",
        f"{likeness('signatures', 'next_signatures')} as near_next",
    )
