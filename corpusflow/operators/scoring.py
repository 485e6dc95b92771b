"""Arrival-order TF-IDF scoring of numbered lemma deliveries.

Input rows are deliveries ``(seq, document, lemmas)`` numbered densely from 1 in arrival order.
For delivery ``i`` and each distinct term ``t`` of its list::

    tf(i, t)  = count of t in list i / highest count of any term in list i
    df(i, t)  = number of deliveries j <= i whose list contains t
    tf_idf    = tf * ln(i / df)

Term counts are taken in-row when deliveries are numbered, and stored with them, so counting
needs no shuffle.  Deliveries lie in slices of their order then, and each term's count within the slice
is stored too: the running ``df`` adds what the slices before hold, one total per term and slice.
Deliveries that were numbered otherwise are shuffled by ``(term, seq chunk)`` (see ``operators.running``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions import scoring as S
from corpusflow.operators.ordering import number_in_order
from corpusflow.operators.running import DEFAULT_CHUNK_SIZE, running_count, running_count_in_slices, running_max
from corpusflow.session import checkpoint_root, shuffle_partitions


COUNTS = "_counts"
SLICE = "_slice"


def _runs(terms: Column) -> Column:
    # Runs of equal terms in a sorted list: a run ends where the term differs from the one after, and starts
    # where the one before it ends.  A list of n lemmas costs O(n) and no shuffle.
    n = F.size(terms)
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | (F.get(terms, i - 1) != F.get(terms, i)))
    starts = F.concat(F.array(F.lit(0)), ends)
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(F.get(terms, a).alias("term"), (b - a).cast("long").alias("cnt")))
    return F.when(n > 0, F.slice(runs, 1, F.size(runs) - 1))


def counted_lemmas() -> dict[str, Column]:
    """Extra column for numbering: each distinct term of the lemma list with its count; null for an empty list."""
    # The lambda binds the sorted list, so each list is sorted once.
    return {COUNTS: F.get(F.transform(F.array(F.sort_array("lemmas")), _runs), F.lit(0))}


def _placed_lemmas(lemmas: Column) -> Column:
    """Like ``counted_lemmas``, with ``nth``: in how many lists of the slice, up to this one, the term occurs."""

    @F.arrow_udf("array<struct<term:string,cnt:bigint,nth:bigint>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = {}
        for lists in batches:
            words = lists.flatten().cast(pa.string()).dictionary_encode()
            terms, code = words.dictionary, words.indices.to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0))
            pairs, counts = np.unique(row * max(len(terms), 1) + code, return_counts=True)
            row, code = np.divmod(pairs, max(len(terms), 1))
            # One term's lists in a row, first to last.
            by_term, lengths = np.argsort(code, kind="stable"), np.bincount(code, minlength=len(terms))
            names = terms.to_pylist()
            before = np.array([seen.get(t, 0) for t in names], np.int64)
            seen.update(zip(names, (before + lengths).tolist()))
            nth = np.empty(len(code), np.int64)
            nth[by_term] = np.arange(1, len(code) + 1) + np.repeat(before - np.cumsum(lengths) + lengths, lengths)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(lists)))])
            found = pa.StructArray.from_arrays([terms.take(pa.array(code)), pa.array(counts), pa.array(nth)], ["term", "cnt", "nth"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return count(lemmas)


def number_deliveries(records: DataFrame, order: list[str], start: int = 0) -> DataFrame:
    """Countable lemma records numbered ``seq`` by ``order`` after ``start``, with their terms counted (checkpointed)."""
    return number_in_order(records, order, "seq", start, extra={COUNTS: _placed_lemmas(F.col("lemmas"))}, slice_column=SLICE)


def _counts_in_row(deliveries: DataFrame) -> DataFrame:
    # The per-delivery maximum is projected before the explode, so it is computed once per list.
    highest = F.array_max(F.col(COUNTS)["cnt"])
    place = [SLICE] if SLICE in deliveries.columns else []
    return deliveries.withColumn("highest", highest).select("seq", "document", F.inline(COUNTS), "highest", *place)


def term_counts(deliveries: DataFrame) -> DataFrame:
    """One row per (seq, distinct term): seq, document, term, cnt, highest.  Empty lists give none.

    Deliveries with ``counted_lemmas()`` carry their counts, which need no shuffle; those of ``number_deliveries``
    also ``nth`` and their slice.  Others are hash-partitioned by ``seq`` once, and the per-delivery count and
    maximum run inside those partitions.
    """
    if COUNTS in deliveries.columns:
        return _counts_in_row(deliveries)
    spark = deliveries.sparkSession
    by_delivery = deliveries.select("seq", "document", "lemmas").repartition(shuffle_partitions(spark), "seq")
    exploded = by_delivery.select("seq", "document", F.explode("lemmas").alias("term"))
    counts = exploded.groupBy("seq", "document", "term").agg(F.count(F.lit(1)).alias("cnt"))
    highest = F.max("cnt").over(Window.partitionBy("seq"))
    return counts.select("seq", "document", "term", "cnt", highest.alias("highest"))


def term_frequencies(deliveries: DataFrame) -> DataFrame:
    """One row per (seq, distinct term): seq, document, term, cnt, tf."""
    counts = term_counts(deliveries)
    return counts.withColumn("tf", S.normalized_tf(F.col("cnt"), F.col("highest"))).drop("highest")


def document_frequencies(
    frequencies: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    carried_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``df``: deliveries up to this one containing the term, plus any carried-in ``df``."""
    if SLICE in frequencies.columns:
        return running_count_in_slices(frequencies, ["term"], "nth", SLICE, "df", carried_df, "df")
    return running_count(frequencies, ["term"], "seq", "df", chunk_size, carried_df, "df")


def score_deliveries(
    deliveries: DataFrame,
    chunk_size: int = DEFAULT_CHUNK_SIZE,
    carried_df: DataFrame | None = None,
) -> DataFrame:
    """Score rows ``seq, document, term, tf, df, document_count, tf_idf`` of numbered deliveries.

    ``carried_df`` (term, df) holds the document frequencies of deliveries numbered before these.
    """
    with_df = document_frequencies(term_frequencies(deliveries), chunk_size, carried_df)
    return with_df.select(
        "seq",
        "document",
        "term",
        "tf",
        "df",
        F.col("seq").alias("document_count"),
        S.tf_idf(F.col("tf"), F.col("seq"), F.col("df")).alias("tf_idf"),
    )


def best_pair(tf_idf: str = "tf_idf", term: str = "term"):
    """(score, term) ordered so that the greater score wins and ties go to the greater term."""
    return F.struct(S.comparable(F.col(tf_idf)).alias("key"), F.col(term).alias("term"),
                    F.col(tf_idf).alias("tf_idf"))


def most_important_terms(scores: DataFrame) -> DataFrame:
    """Per document key, the greatest (tf_idf, term) over all of its score rows."""
    best = scores.groupBy("document").agg(F.max(best_pair()).alias("_best"))
    return best.select("document", F.col("_best.term").alias("term"), F.col("_best.tf_idf").alias("tf_idf"))


def top_term_changelog(scores: DataFrame, chunk_size: int = DEFAULT_CHUNK_SIZE,
                       carried_top: DataFrame | None = None) -> DataFrame:
    """After each delivery with scores, its document's best (tf_idf, term) so far.

    ``carried_top`` (document, term, tf_idf) holds each document's best from earlier deliveries.
    """
    # ``seq`` names a delivery, so its document is carried along.  Kept, since the running maximum reads it twice.
    checkpoint_root(scores.sparkSession)
    per_delivery = scores.groupBy("seq").agg(
        F.first("document").alias("document"), F.max(best_pair()).alias("_best")).checkpoint()
    carried = None
    if carried_top is not None:
        carried = carried_top.select("document", best_pair().alias("_carried_best"))
    running = running_max(per_delivery, ["document"], "seq", "_best", "_top", chunk_size,
                          carried, "_carried_best")
    return running.select(
        "seq", "document", F.col("_top.term").alias("term"), F.col("_top.tf_idf").alias("tf_idf")
    )
