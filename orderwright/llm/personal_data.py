"""Personal data in texts: known forms by pattern, others by the company they keep.

E-mail addresses, IP addresses, card and phone numbers have forms of their own. They are the
seeds. The words in front of a seed ("reach me at ...") are a lexical pattern, and whatever else
looks like an identifier after the same words may be one too. Patterns and identifiers form a
graph, scored in rounds: a pattern is as trustworthy as the distinct identifiers it precedes,
and an identifier as its patterns. Only patterns that many different identifiers support count,
so a sentence copied into many documents proves nothing.

Everything is SQL expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.matches import matches
from orderwright.llm.tables import read_documents, texts_of, written

_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = "[A-Za-z0-9-]"
_CHAIN = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9])"

#: Seeds by kind, in order of listing. Runs are tried from their first character only, and never
#: given back, so that long runs without a match cost no more than other text.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}++(?:\.{_DOMAIN}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": _CHAIN + r"{15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Other strings that may identify someone: 6 to 40 characters, at least 4 of them digits.
_WORDY = "[A-Za-z0-9_/.-]"
CANDIDATE = (
    rf"(?<!{_WORDY}|[+@])(?=(?:[^0-9\s]{{0,40}}[0-9]){{4}})[A-Za-z0-9]{_WORDY}{{4,38}}(?<=[A-Za-z0-9])(?![A-Za-z0-9_/@-]|\.[A-Za-z0-9])"
)

#: Distinct identifiers that must support a pattern, and the confidence from which one counts.
LEAST_SUPPORT = 5
LEAST_CONFIDENCE = 0.7
ROUNDS = 3


def _valid(kind: str) -> str:
    """SQL for whether the match ``x`` of a kind holds what its form promises."""
    digits = "regexp_replace(x.value, '[^0-9]', '')"
    if kind == "ip":
        return "forall(split(x.value, '[.]'), p -> length(ltrim('0', p)) <= 3 and int(right(concat('0', ltrim('0', p)), 4)) <= 255)"
    if kind == "phone":
        return f"length({digits}) between 8 and 15"
    if kind == "card":  # Luhn: every second digit from the right counts double, less 9 beyond 9
        return f"""aggregate(transform(split(reverse({digits}), ''), (d, i) -> coalesce(int(nullif(d, '')), 0) * (1 + i % 2)),
            0, (sum, d) -> sum + d - if(d > 9, 9, 0)) % 10 = 0"""
    return "true"


def _context(span: str) -> str:
    """SQL for the pattern in front of a span: its last two words, digits made alike."""
    near = f"regexp_replace(lower(right({span}.before, 80)), '[0-9]', '0')"
    return f"regexp_replace(regexp_extract({near}, '(?:^|\\\\s)(\\\\S+\\\\s+\\\\S+)\\\\s*$', 1), '\\\\s+', ' ')"


def find_seeds(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, seeds, others): the spans of known forms by kind, and of every seed and
    candidate its value, its pattern and whether it is a seed."""
    texts = texts_of(docs).selectExpr("doc_id", "xxhash64(doc_id, text) as row_key", "coalesce(text, '') as text")
    for kind, pattern in PATTERNS.items():
        texts = texts.withColumn(kind, F.expr(f"filter({matches('text', pattern)}, x -> {_valid(kind)})"))
    kinds = [f"transform({k}, x -> struct({i} as rank, '{k}' as kind, x.start, x.end, x.value, x.before))" for i, k in enumerate(PATTERNS)]
    texts = texts.withColumn("found", F.expr(f"concat({', '.join(kinds)})"))
    free = "not exists(found, k -> k.start < c.end and c.start < k.end)"
    texts = texts.withColumn("candidates", F.expr(f"filter({matches('text', CANDIDATE)}, c -> {free})"))

    def instance(array: str, seed: str) -> str:
        return f"transform({array}, x -> struct(x.start, x.end, lower(x.value) as value, {_context('x')} as pattern, {seed} as seed))"

    return texts.selectExpr(
        "doc_id",
        "row_key",
        "transform(found, x -> struct(x.rank, x.start, x.end, x.kind)) as seeds",
        f"filter(concat({instance('found', 'true')}, {instance('candidates', 'false')}), x -> x.pattern <> '') as instances",
    )


def trusted_patterns(instances: DataFrame) -> DataFrame:
    """(pattern, confidence) of the patterns to trust, from (value, pattern, seed) rows.

    A pattern's confidence is the mean score of its distinct identifiers; the score of one that
    is no seed is the chance that any of its patterns is right. A pattern that too few
    identifiers support has no confidence."""
    edges = instances.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    broad = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SUPPORT).select("pattern")
    edges = written(edges.join(broad, "pattern", "left_semi"), "identifier-patterns")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(ROUNDS):
        support = F.count(F.when(F.col("score") >= 0.5, 1))
        patterns = scored.groupBy("pattern").agg(F.when(support >= LEAST_SUPPORT, F.avg("score")).otherwise(0.0).alias("confidence"))
        if i == ROUNDS - 1:
            break
        doubt = F.sum(F.ln(1 - F.least("confidence", F.lit(0.999))))
        scores = edges.where("not seed").join(patterns.where("confidence > 0"), "pattern").groupBy("value").agg((1 - F.exp(doubt)).alias("reached"))
        scored = edges.join(scores, "value", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("reached", F.lit(0.0))))
    return patterns.where(F.col("confidence") >= LEAST_CONFIDENCE)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per document: an array of (rank, start, end, kind), by kind and start.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and, for identifiers that only their patterns
    give away, ``context``. Positions are in code points, ends exclusive. A null or empty text has
    none. Equal rows get equal spans."""
    found = written(find_seeds(docs), "identifiers")
    instances = found.select("row_key", F.explode("instances").alias("x")).select("row_key", "x.*")
    trusted = trusted_patterns(instances.select("value", "pattern", "seed"))
    new = instances.where("not seed").join(trusted.select("pattern"), "pattern", "left_semi")
    new = new.groupBy("row_key").agg(
        F.collect_set(F.struct(F.lit(len(PATTERNS)).alias("rank"), "start", "end", F.lit("context").alias("kind"))).alias("more")
    )
    both = found.select("doc_id", "row_key", "seeds").join(new, "row_key", "left")
    return both.selectExpr("doc_id", "array_sort(if(more is null, seeds, concat(seeds, more))) as spans")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts by kind, a digest of the known forms, and all spans."""

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"

    return find_personal_data(read_documents(spark, folder)).selectExpr(
        "doc_id",
        *(f"cast(size(filter(spans, x -> x.kind = '{kind}')) as long) as n_{kind}" for kind in PATTERNS),
        f"sha2({listed(f'filter(spans, x -> x.rank < {len(PATTERNS)})')}, 256) as base_sha256",
        f"{listed('spans')} as spans",
    )
