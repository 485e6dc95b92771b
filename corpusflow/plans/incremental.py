"""Scoring a long history in pieces, carrying the count and document frequencies between pieces.

Because scores depend only on earlier deliveries, a piece of consecutive deliveries can be scored
from (a) the count of deliveries before it and (b) each term's document frequency so far.  Both are
written as state after every piece, so a stopped backfill restarts from the last finished piece and
an incremental run only reads the stored state, never the old deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import schemas
from corpusflow.operators import scoring as ops
from corpusflow.operators.records import ARRIVAL_ORDER, countable_lemma_records
from corpusflow.plans.scoring import deliveries, lemma_records
from corpusflow.session import work_dir
from corpusflow.sources.objects import path_exists
from corpusflow.sources.topics import read_keyed_output, write_keyed, write_table

# Records before this instant (UTC) are the stored history; the rest are new.
CUT = "2026-05-01T00:00:00Z"


def merged_df(carried: DataFrame | None, scored: DataFrame) -> DataFrame:
    """Document frequencies after ``scored``: the greatest ``df`` per term, else the carried one."""
    latest = scored.groupBy("term").agg(F.max("df").alias("_new"))
    if carried is None:
        return latest.withColumnRenamed("_new", "df")
    return carried.join(latest, "term", "full_outer").select("term", F.coalesce("_new", "df").alias("df"))


def merged_top(carried: DataFrame | None, scored: DataFrame) -> DataFrame:
    """Each document's best (tf_idf, term) over the carried table and the new scores."""
    new = ops.most_important_terms(scored)
    both = new if carried is None else carried.select("document", "term", "tf_idf").unionByName(new)
    return ops.most_important_terms(both)


def backfill(numbered: DataFrame, out_dir: str, k: int = 8) -> DataFrame:
    """Score numbered deliveries in ``k`` consecutive runs of ``seq``; each run starts from the state
    the previous one wrote.  Finished runs are skipped: what is left after the stored count is cut into the
    remaining runs, or one more run if all are finished, so a history that grew meanwhile is scored whole."""
    spark = numbered.sparkSession
    total = numbered.agg(F.max("seq")).first()[0] or 0
    finished, start, carried_path = 0, 0, None
    while path_exists(f"{out_dir}/state/chunk={finished}/count/_SUCCESS"):
        carried_path = f"{out_dir}/state/chunk={finished}"
        start = spark.read.parquet(f"{carried_path}/count").first()[0]
        finished += 1
    runs = max(k - finished, 1 if total > start else 0)
    bounds = [start + (total - start) * i // max(runs, 1) for i in range(runs + 1)]
    for r, (after, upto) in enumerate(zip(bounds, bounds[1:]), finished):
        state = f"{out_dir}/state/chunk={r}"
        piece = numbered.filter((F.col("seq") > after) & (F.col("seq") <= upto))
        carried = spark.read.parquet(f"{carried_path}/df") if carried_path else None
        scored = ops.score_deliveries(piece, carried_df=carried)
        write_keyed(scored, f"{out_dir}/scores", "document", f"chunk-{r}")
        written = read_keyed_output(spark, f"{out_dir}/scores").filter(F.col("run") == f"chunk-{r}")
        write_table(merged_df(carried, written), f"{state}/df")
        # The count is written last: its presence marks the run as finished.
        write_table(spark.createDataFrame([(upto,)], "document_count BIGINT"), f"{state}/count")
        carried_path = state
    return read_keyed_output(spark, f"{out_dir}/scores").select(*schemas.SCORE_COLUMNS)


def backfill_scores_in_chunks(spark: SparkSession, tables_dir: str, k: int = 8,
                              out_dir: str | None = None) -> DataFrame:
    """Arrival-order scores of all lemma deliveries, computed in ``k`` pieces with carried state."""
    out_dir = out_dir or work_dir(spark, "backfill_scores_in_chunks")
    return backfill(deliveries(spark, tables_dir), out_dir, k)


def store_state(scored: DataFrame, count: int, out_dir: str, version: str,
                carried_df: DataFrame | None = None, carried_top: DataFrame | None = None) -> None:
    """Write count, df per term and top term per document as state ``version``."""
    spark = scored.sparkSession
    state = f"{out_dir}/state/version={version}"
    write_table(merged_df(carried_df, scored), f"{state}/df")
    write_table(merged_top(carried_top, scored), f"{state}/top")
    write_table(spark.createDataFrame([(count,)], "document_count BIGINT"), f"{state}/count")


def append(new_records: DataFrame, out_dir: str, stored: str, version: str) -> DataFrame:
    """Score new distinct lemma records on top of the state stored at ``stored``.

    New deliveries are numbered after the stored count; old scores are never read or rewritten.
    The merged df, upserted top terms and new count are stored as state ``version``.
    """
    spark = new_records.sparkSession
    count = spark.read.parquet(f"{stored}/count").first()[0]
    carried_df = spark.read.parquet(f"{stored}/df")
    carried_top = spark.read.parquet(f"{stored}/top")
    numbered = ops.number_deliveries(countable_lemma_records(new_records), ARRIVAL_ORDER, count)
    scored = ops.score_deliveries(numbered, carried_df=carried_df)
    write_keyed(scored, f"{out_dir}/scores", "document", f"version-{version}")
    written = read_keyed_output(spark, f"{out_dir}/scores").filter(F.col("run") == f"version-{version}")
    new_count = count + numbered.count()
    store_state(written, new_count, out_dir, version, carried_df, carried_top)
    return written.select(*schemas.SCORE_COLUMNS)


def append_scores_incrementally(spark: SparkSession, tables_dir: str, cut: str = CUT,
                                out_dir: str | None = None) -> DataFrame:
    """Score the deliveries from ``cut`` on against the state stored for the deliveries before it."""
    out_dir = out_dir or work_dir(spark, "append_scores_incrementally")
    records = lemma_records(spark, tables_dir)
    before = F.col("timestamp") < F.lit(cut).cast("timestamp")
    old = ops.number_deliveries(countable_lemma_records(records.filter(before)), ARRIVAL_ORDER)
    old_scores = ops.score_deliveries(old)
    write_keyed(old_scores, f"{out_dir}/scores", "document", "version-0")
    stored_scores = read_keyed_output(spark, f"{out_dir}/scores").filter(F.col("run") == "version-0")
    store_state(stored_scores, old.count(), out_dir, "0")
    return append(records.filter(~before), out_dir, f"{out_dir}/state/version=0", "1")
