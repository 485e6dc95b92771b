"""Lexicon lemmatizer: text to an ordered lemma list with a stop list and a form-to-lemma table.

For each text: tokens (letter, mark and digit runs with an optional apostrophe tail, clitics
stripped) -> letter-only tokens, lower-cased -> stop words dropped (tested on the surface token) ->
each form replaced by its lemma.  Order and repeats are kept; a text without lemmas yields ``[]``.

A lexicon of bounded size goes to every task, which looks up the words of whole texts at once: no token becomes a
row, and nothing is shuffled or sorted.  With a larger lexicon the words are exploded with their positions, joined
by shuffle and collected back per record in position order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import CLITIC_PATTERN, LETTERS_ONLY_PATTERN, TOKEN_PATTERN, letter_words, tokens
from corpusflow.session import BROADCAST_ROW_LIMIT, broadcast_if_small

# Copies of a large lookup, so that as many tasks share the tokens of one frequent word.
LANES = 32


def lemma_lookup(stop_words: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """One row per known word: word, is_stop, lemma (null when the word is not a form).

    The lookup is marked for broadcast when the two inputs together hold at most
    ``BROADCAST_ROW_LIMIT`` rows (a bound on the lookup's size).  A larger one is joined by shuffle and
    has each word once per ``lane``; ``with_word_facts`` joins either kind.
    """
    stops = stop_words.select(F.col("word"), F.lit(True).alias("is_stop")).dropDuplicates(["word"])
    forms = lemma_forms.select(F.col("form").alias("word"), F.col("lemma")).dropDuplicates(["word"])
    joined = stops.join(forms, "word", "full_outer").select(
        "word", F.coalesce("is_stop", F.lit(False)).alias("is_stop"), "lemma")
    bound = stop_words.count() + lemma_forms.count()
    if bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(joined)
    return joined.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))


def with_word_facts(rows: DataFrame, token: str, lookup: DataFrame, spread: list[str]) -> DataFrame:
    """``rows`` with the lookup's ``word``, ``is_stop`` and ``lemma`` for ``token``; null where it is unknown.

    With a lookup in lanes, the tokens of one word are dealt to the lanes by the columns ``spread``, and null
    tokens, which match nothing, to all tasks alike.
    """
    if "lane" not in lookup.columns:
        return rows.join(lookup, F.col(token) == F.col("word"), "left")
    place = F.xxhash64(*spread)
    dealt = rows.withColumn("_lane", F.when(F.col(token).isNull(), place).otherwise(F.pmod(place, F.lit(LANES))))
    lanes = lookup.withColumn("lane", F.col("lane").cast("long"))
    return dealt.join(lanes, (F.col(token) == F.col("word")) & (F.col("_lane") == F.col("lane")), "left").drop("_lane", "lane")


def _looked_up(words: Column, lookup: DataFrame) -> Column:
    """The lemma list of each text, given its words joined by spaces and a lookup without lanes."""
    facts = lookup.select("word", "is_stop", "lemma").toArrow().combine_chunks()
    # An empty text splits into one empty word, which is no word.
    known = pa.concat_arrays([facts["word"].combine_chunks().cast(pa.string()), pa.array([""])]) if len(facts) else pa.array([""])
    lemmas = pa.array(facts["lemma"].to_pylist() + [None], pa.string())
    dropped = pa.array(facts["is_stop"].to_pylist() + [True], pa.bool_())

    @F.arrow_udf("array<string>")
    def look_up(texts: pa.Array) -> pa.Array:
        lists = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), " ")
        found = lists.flatten().cast(pa.string())
        at = pc.index_in(found, value_set=known)
        kept = pc.invert(pc.fill_null(dropped.take(at), False))
        before = np.concatenate([[0], np.cumsum(kept.to_numpy(zero_copy_only=False))])
        ends = before[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pc.coalesce(lemmas.take(at), found).filter(kept))

    return look_up(words)


def lemmatize(
    records: DataFrame,
    key: list[str],
    content: str,
    lookup: DataFrame,
    out: str = "lemmas",
    carry: list[str] | None = None,
) -> DataFrame:
    """Add ``out`` (lemma list) to each record; returns ``key + carry + [out]``.

    ``key`` must identify a record; ``carry`` names other columns to keep.
    """
    carry = [c for c in (carry or []) if c not in key]
    if "lane" in lookup.columns:
        return _lemmatize_by_row(records, key, content, lookup, out, carry)
    return records.select(*key, *carry, _looked_up(letter_words(F.col(content)), lookup).alias(out))


def lemmatize_keys(records: DataFrame, key: str, content: str, lookup: DataFrame) -> DataFrame:
    """``key, lemmas`` for each different ``key``: the lemmas of rows that share one are merged by position."""
    if "lane" in lookup.columns:
        return lemmatize(records, [key], content, lookup)
    repeated = broadcast_if_small(records.groupBy(key).count().where("count > 1").select(F.col(key).alias("_key")))
    same = F.col(key).eqNullSafe(F.col("_key"))
    merged = _lemmatize_by_row(records.join(repeated, same, "left_semi"), [key], content, lookup, "lemmas", [])
    return lemmatize(records.join(repeated, same, "left_anti"), [key], content, lookup).unionByName(merged)


def _lemmatize_by_row(records: DataFrame, key: list[str], content: str, lookup: DataFrame, out: str, carry: list[str]) -> DataFrame:
    # Raw tokens are exploded first, so clitic stripping, the letters-only test and lower-casing
    # run as ordinary (code-generated) column expressions rather than per-element lambdas.
    raw = F.regexp_extract_all(F.col(content), F.lit(TOKEN_PATTERN), 0)
    exploded = records.select(*key, *carry, F.posexplode_outer(raw).alias("_pos", "_raw"))
    stripped = F.regexp_replace(F.col("_raw"), F.lit(CLITIC_PATTERN), F.lit(""))
    letters = stripped.rlike(LETTERS_ONLY_PATTERN)
    exploded = exploded.withColumn("_tok", F.when(letters, F.lower(stripped))).drop("_raw")
    joined = with_word_facts(exploded, "_tok", lookup, [*key, "_pos"])
    keep = F.col("_tok").isNotNull() & ~F.coalesce(F.col("is_stop"), F.lit(False))
    picked = F.when(keep, F.struct(F.col("_pos"), F.coalesce(F.col("lemma"), F.col("_tok")).alias("l")))
    grouped = joined.groupBy(*key, *carry).agg(F.array_sort(F.collect_list(picked)).alias("_picked"))
    return grouped.select(*key, *carry, F.transform("_picked", lambda p: p["l"]).alias(out))


def token_lists(records: DataFrame, content: str, out: str = "tokens") -> DataFrame:
    """Add ``out`` = ordered tokens before any filtering."""
    return records.withColumn(out, tokens(F.col(content)))


def alphabetic_token_lists(records: DataFrame, content: str, out: str = "tokens") -> DataFrame:
    """Add ``out`` = letter-only tokens, lower-cased."""
    return records.withColumn(out, F.array_remove(F.split(letter_words(F.col(content)), " "), ""))


def without_stop_words(
    records: DataFrame, key: list[str], content: str, stop_words: DataFrame, out: str = "tokens",
    carry: list[str] | None = None,
) -> DataFrame:
    """Letter-only lower-cased tokens with stop words removed (no form mapping)."""
    empty_forms = stop_words.sparkSession.createDataFrame([], "form STRING, lemma STRING")
    return lemmatize(records, key, content, lemma_lookup(stop_words, empty_forms), out, carry)
