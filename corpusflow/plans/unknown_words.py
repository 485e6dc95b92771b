"""Lemmas for words outside the lexicon, guessed from the endings of the words inside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators.endings import completed_lexicon, guess_lemmas, learn_endings, lexicon_words
from corpusflow.operators.lemmatize import lemma_lookup, lemmatize
from corpusflow.operators.records import RECORD_KEY
from corpusflow.plans.texts import decodable_texts, keep_alphabetic_tokens
from corpusflow.session import work_dir
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import write_table

GROUPS = 5


def stored_endings(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The rules learned from the whole lexicon, kept at ``out_dir``/ending-rules."""
    rules = learn_endings(lexicon_words(read_table(spark, tables_dir, "lemma_forms")))
    return spark.read.parquet(write_table(rules, f"{out_dir}/ending-rules"))


def lemmatize_unknown_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word of the lexicon with the lemma that the rest of the lexicon suggests.

    Words are dealt into five groups by their lemma, and each group's lemmas are guessed from the other four.
    This measures how well unknown words do; the rules learned from all groups are stored beside it.
    """
    stored_endings(spark, tables_dir, out_dir or work_dir(spark, "lemmatize_unknown_words"))
    pairs = F.transform(F.sequence(F.lit(1), F.length(F.hex("lemma")), F.lit(2)),
                        lambda at: F.conv(F.substring(F.hex("lemma"), at, F.lit(2)), 16, 10).cast("int"))
    fold = F.aggregate(pairs, F.lit(0), lambda total, byte: total + byte) % GROUPS
    words = lexicon_words(read_table(spark, tables_dir, "lemma_forms")).withColumn(
        "fold", F.when(F.length("lemma") > 0, fold).otherwise(0).cast("int"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(GROUPS - 1)), F.array("fold"))
    endings = learn_endings(words.select("word", "lemma", F.explode(others).alias("fold")), "fold")
    return guess_lemmas(words, endings, "fold").select("word", "fold", "guess")


def lemmatize_with_guesses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lemma list of each decodable text, with guessed lemmas for the words that the lexicon lacks."""
    out_dir = out_dir or work_dir(spark, "lemmatize_with_guesses")
    endings = stored_endings(spark, tables_dir, out_dir)
    used = keep_alphabetic_tokens(spark, tables_dir).select(F.explode("tokens"))
    completed = completed_lexicon(read_table(spark, tables_dir, "lemma_forms"), endings, used)
    # Kept, since the lookup is counted before it is used, and each time all texts would be read again.
    lexicon = spark.read.parquet(write_table(completed, f"{out_dir}/lexicon"))
    return lemmatize(decodable_texts(spark, tables_dir), RECORD_KEY, "content",
                     lemma_lookup(read_table(spark, tables_dir, "stop_words"), lexicon))
