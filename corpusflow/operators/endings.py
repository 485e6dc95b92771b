"""Guess the lemmas of words that the lexicon lacks, from how it inflects similar words.

A rule takes an ending off a word and puts another one on.  The lexicon's words are laid into a suffix tree: each
node is an ending, up to six letters long, and holds the rule that most words with it follow.  An unknown word
follows the rule of the longest of its endings that enough words share.  Rules of single irregular words are left
out, since they say nothing about others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 6  # letters of an ending
RULE_WORDS = 10  # fewest words that make a rule
NODE_WORDS = 5  # fewest words that make an ending worth following


def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """``word, lemma`` of all forms, and of all lemmas that are no form and stay as they are."""
    base = lexicon.select("lemma").distinct().join(lexicon.select(F.col("form").alias("lemma")), "lemma", "left_anti")
    return lexicon.select(F.col("form").alias("word"), "lemma").union(base.select("lemma", "lemma"))


def _endings(word: Column) -> Column:
    """All endings of a word up to the longest, the empty one included."""
    return F.transform(F.sequence(F.lit(0), F.least(F.length(word), F.lit(LONGEST))), lambda n: F.right(word, n))


def learn_endings(words: DataFrame, *model: str) -> DataFrame:
    """The rule of each ending: ``ending, strip, add``, learned from ``word, lemma``.

    With columns ``model`` there is one tree for each of their values.
    """
    same = F.size(F.filter(F.sequence(F.lit(1), F.greatest(F.length("word"), F.lit(1))),
                           lambda n: F.left("word", n) == F.left(F.rpad("lemma", F.length("word"), "\0"), n)))
    ruled = words.where("word <> ''").select(
        *model, "word", F.substring("word", same + 1, F.length("word")).alias("strip"),
        F.substring("lemma", same + 1, F.length("lemma")).alias("add"))
    regular = ruled.groupBy(*model, "strip", "add").count().where(F.col("count") >= RULE_WORDS).drop("count")
    followed = (
        ruled.join(regular, [*model, "strip", "add"]).withColumn("ending", F.explode(_endings(F.col("word"))))
        .where(F.length("ending") >= F.length("strip"))
        .groupBy(*model, "ending", "strip", "add").count())
    # Of equally frequent rules the one that changes least counts.
    best = F.max(F.struct("count", -F.length("strip"), "strip", "add"))
    return (
        followed.groupBy(*model, "ending").agg(F.sum("count").alias("words"), best.alias("rule"))
        .where(F.col("words") >= NODE_WORDS).select(*model, "ending", "rule.strip", "rule.add"))


def guess_lemmas(words: DataFrame, endings: DataFrame, *model: str) -> DataFrame:
    """``words`` (distinct rows with ``word``) with their ``guess``; without any known ending a word stays as it is."""
    rule = F.max(F.struct(F.length("ending"), "strip", "add")).alias("rule")
    asked = words.select(*model, "word").distinct()
    found = asked.withColumn("ending", F.explode(_endings(F.col("word")))).join(endings, [*model, "ending"]).groupBy(*model, "word").agg(rule)
    kept = F.left("word", F.length("word") - F.length("rule.strip"))
    guess = F.coalesce(F.concat(kept, "rule.add"), "word")
    return words.join(found.select(*model, "word", guess.alias("guess")), [*model, "word"], "left").withColumn(
        "guess", F.coalesce("guess", "word"))


def completed_lexicon(lexicon: DataFrame, endings: DataFrame, words: DataFrame) -> DataFrame:
    """``form, lemma``: the lexicon, and a guess for each of ``words`` (one column) that it doesn't have."""
    asked = words.select(F.col(words.columns[0]).alias("word")).where("word is not null").distinct()
    unknown = asked.join(lexicon_words(lexicon).select("word"), "word", "left_anti")
    return lexicon.select("form", "lemma").union(guess_lemmas(unknown, endings).select("word", "guess"))
