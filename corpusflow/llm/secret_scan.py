"""Find credentials in texts with DataFrame functions only.

Regular expressions are slow on every character of a corpus, and few texts hold what they look for.  From
each expression we derive which three-letter strings a match must contain, as a condition of ANDs and ORs.
An inverted index lists for each of these trigrams the texts that hold it, by hash.  Intersecting and merging
its postings yields the candidates, and only they are searched.  An expression that no trigram is mandatory
for, such as a run of hex digits, searches every text.

Texts are never shuffled: the candidates go to them, as a bitmap of hashes with a fixed size.  Two texts whose
hashes meet in it cost one search more and change no result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as ops
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import table

_MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret; ``value_group``, if set, must hold at least ``shortest`` characters."""

    kind: str
    pattern: str
    value_group: int = 0
    shortest: int = 0


BASE_RULES = (
    SecretRule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
)


def _strings(item) -> set[str] | None:
    """All strings that one part of an expression can match, or None where they are too many."""
    op, value = item
    if op is ops.LITERAL:
        return {chr(value).lower()}
    if op is ops.SUBPATTERN:
        return _joined(value[3])
    if op is ops.BRANCH:
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if op is ops.IN and all(o is ops.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is ops.MAX_REPEAT and value[1] <= 4:
        body = _joined(value[2])
        if body is not None and len(body) ** value[1] <= _MOST_STRINGS:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(body, repeat=n)}
    return None


def _joined(items) -> set[str] | None:
    whole = {""}
    for item in items:
        part = _strings(item)
        if part is None or len(whole) * len(part) > _MOST_STRINGS:
            return None
        whole = {a + b for a, b in product(whole, part)}
    return whole


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """What lower-cased texts with a match must contain: all clauses, each by one of its sets of trigrams."""
    clauses, run = [], {""}

    def close():
        sets = [sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(run)]
        if all(sets):
            # A set that holds all of another one asks for more and adds no text.
            clauses.append([s for s in sets if not any(set(o) < set(s) for o in sets)])

    for item in parser.parse(pattern):
        part = _strings(item)
        if part is not None and len(run) * len(part) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, part)}
        else:
            close()
            run = part if part is not None else {""}
    close()
    return clauses


def postings(texts: DataFrame, trigrams: list[str], text: str = "text") -> DataFrame:
    """The inverted index of ``trigrams``: one row (trigram, content) for each different text that holds one.

    ``content`` is the text's hash.  Texts are lower-cased before; a null text has no postings.
    """
    endings = {}
    for t in trigrams:
        endings.setdefault(t[0], []).append(re.escape(t[1:]))
    # Looking ahead finds trigrams that overlap; grouping them by first letter skips most places at once.
    any_trigram = "(?=(" + "|".join(f"{re.escape(a)}(?:{'|'.join(b)})" for a, b in sorted(endings.items())) + "))"
    held = F.array_distinct(F.regexp_extract_all(F.lower(F.col(text)), F.lit(any_trigram), F.lit(1)))
    return texts.select(F.xxhash64(text).alias("content"), F.explode(held).alias("trigram")).select("trigram", "content")


def candidates(index: DataFrame, queries: list[list[list[list[str]]]]) -> DataFrame:
    """``content`` of the texts that meet at least one of ``queries``, from the postings in ``index``."""
    wanted = [
        F.struct(F.lit(t).alias("trigram"), F.lit(q).alias("query"), F.lit(c).alias("clause"),
                 F.lit(g).alias("group"), F.lit(len(group)).alias("needed"))
        for q, query in enumerate(queries) for c, clause in enumerate(query) for g, group in enumerate(clause)
        for t in group]
    clauses = F.get(F.array(*[F.lit(len(query)) for query in queries]), F.col("query"))
    terms = index.sparkSession.range(1).select(F.inline(F.array(*wanted)))
    # A text is in the intersection of a group's posting lists if it is in as many as there are trigrams.
    # Counting by text keeps the long list of a frequent trigram from filling one task.  Copies of a text are
    # merged before its postings meet, and all counts then use the same partitions.
    return (
        index.distinct().repartition("content").join(F.broadcast(terms), "trigram")
        .groupBy("content", "query", "clause", "group", "needed").agg(F.count("*").alias("held"))
        .where("held = needed")
        .groupBy("content", "query").agg(F.count_distinct("clause").alias("met"))
        .where(F.col("met") == clauses)
        .select("content").distinct()
    )


def _marked(df: DataFrame, chosen: DataFrame, text: str, filter_bits: int) -> DataFrame:
    """``df`` with ``__candidate``: whether the text's hash is, or meets, one of ``chosen``."""
    place = lambda content: F.pmod(content, F.lit(1 << filter_bits))
    bitmaps = (
        chosen.select(place(F.col("content")).alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("__bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("__bits")))
    own = place(F.xxhash64(text))
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("__bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (
        df.withColumn("__bucket", F.bitmap_bucket_number(own))
        .join(F.broadcast(bitmaps), "__bucket", "left")
        .withColumn("__candidate", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
        .drop("__bucket", "__bits")
    )


def _spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Start, kind and end of all matches, leftmost first, in code points."""
    # The texts between matches and the matches themselves alternate, so their running lengths are the ends.
    hits = F.filter(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                     F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("hit")),
        lambda x: x["hit"].isNotNull())
    lengths = F.transform(hits, lambda x: F.struct(
        x["hit"].alias("hit"), (F.length(x["gap"]) + F.length(x["hit"])).alias("end")))
    # Each step adds the sum that ends 1, 2, 4, ... places before, so all sums are there after log2(n) steps.
    placed = F.aggregate(
        F.sequence(F.lit(0), F.ceil(F.log2(F.length(text) + 1)).cast("int")), lengths,
        lambda sums, step: F.transform(sums, lambda x, i: F.struct(
            x["hit"].alias("hit"),
            (x["end"] + F.coalesce(F.get(sums, i - F.pow(F.lit(2), step).cast("int"))["end"], F.lit(0))).alias("end"))))
    value = lambda hit: F.regexp_extract(hit, rule.pattern, rule.value_group)
    return F.transform(
        F.filter(placed, lambda x: F.length(value(x["hit"])) >= rule.shortest),
        lambda x: F.struct((x["end"] - F.length(x["hit"])).alias("start"), F.lit(order).alias("kind"), x["end"].alias("end")),
    )


def find_secrets(df: DataFrame, rules=BASE_RULES + MORE_RULES, text: str = "text", filter_bits: int = 27) -> DataFrame:
    """Add ``secrets``: an array of (start, kind, end), by start and then by the rules' order.

    ``kind`` is the rule's place in ``rules``; offsets count code points and the end is exclusive.  Matches
    of one rule don't overlap, those of different rules may.  A null text counts as empty and has none.
    An input column called ``secrets`` is replaced.

    ``df`` is read twice, for the index and for the search.  Every task holds the candidates as a bitmap of up
    to ``2 ** filter_bits`` bits (16 MiB); more bits spare searches where candidates are many millions.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for group in clause for t in group})
    body = F.coalesce(F.col(text), F.lit(""))
    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)")
    if trigrams:
        chosen = candidates(postings(df, trigrams, text), [query for query in queries if query])
        marked = _marked(df, chosen, text, filter_bits)
    else:
        marked = df.withColumn("__candidate", F.lit(False))
    found = [
        F.when((F.col("__candidate") if query else F.lit(True)) & body.rlike(rule.pattern), _spans(body, rule, order))
        .otherwise(none)
        for order, (rule, query) in enumerate(zip(rules, queries))]
    return marked.withColumn("secrets", F.array_sort(F.concat(*found))).drop("__candidate")


def scan_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the three base kinds, and all spans as text."""
    rules = BASE_RULES + MORE_RULES
    names = F.array(*[F.lit(r.kind) for r in rules])
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    return find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"), rules).select(
        "doc_id", of_kind(0).alias("n_assign"), of_kind(1).alias("n_access"), of_kind(2).alias("n_hex"),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )
