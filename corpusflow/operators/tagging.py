"""Lemmas by part of speech: a small linear model reads each token with its two neighbours.

A token's score for a part of speech is the sum of the weights of the token itself, of the token before it and
of the one after it.  Of the parts of speech that the form is known under, the best one names the lemma; a tie
goes to the one listed first.  A form that the model has not met is its own lemma.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import LETTERS_ONLY_PATTERN, tokens
from corpusflow.operators.lemmatize import with_word_facts
from corpusflow.session import broadcast_if_small

PARTS_OF_SPEECH = ("noun", "verb", "adjective")
_FEATURES = {"word": "token", "previous": "before", "next": "after"}


@dataclass(frozen=True)
class TaggingModel:
    """``forms``: the lemmas of each form; ``weights``: per kind of feature, the weights of each token."""

    forms: DataFrame
    weights: dict[str, DataFrame]


def tagging_model(tagged_forms: DataFrame, tag_weights: DataFrame) -> TaggingModel:
    """The model from its tables: (form, noun, verb, adjective) and (feature, noun, verb, adjective)."""
    forms = tagged_forms.select(F.col("form").alias("token"), F.struct(*PARTS_OF_SPEECH).alias("_lemmas"))
    weights = {
        column: broadcast_if_small(
            tag_weights.where(F.col("feature").startswith(f"{kind}=")).select(
                F.expr(f"substring(feature, {len(kind) + 2})").alias(column), F.struct(*PARTS_OF_SPEECH).alias(f"_{column}")))
        for kind, column in _FEATURES.items()}
    return TaggingModel(broadcast_if_small(forms), weights)


def tokens_in_context(records: DataFrame, key: list[str], content: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``key, carry, position, token, before, after, letters``: one row per token, numbers and stop words too.

    Tokens are in lower case; ``letters`` tells whether the token was made of letters only.  A record without tokens has one row without a position.
    """
    listed = records.select(*key, *carry, tokens(F.col(content)).alias("_tokens"))
    around = F.transform("_tokens", lambda t, i: F.struct(
        F.lower(t).alias("token"), F.lower(F.get("_tokens", i - 1)).alias("before"),
        F.lower(F.get("_tokens", i + 1)).alias("after"), t.rlike(LETTERS_ONLY_PATTERN).alias("letters")))
    return listed.select(*key, *carry, F.posexplode_outer(around).alias("position", "_t")).select(
        *key, *carry, "position", "_t.*")


def with_model_lemmas(rows: DataFrame, model: TaggingModel) -> DataFrame:
    """Add ``model_lemma`` to rows with ``token, before, after``."""
    found = rows.join(model.forms, "token", "left")
    for column, weights in model.weights.items():
        found = found.join(weights, column, "left")
    score = lambda part: sum(F.coalesce(F.col(f"_{column}.{part}"), F.lit(0)) for column in model.weights)
    options = [F.when(F.col(f"_lemmas.{part}").isNotNull(), F.struct(
        score(part).alias("score"), F.lit(-place).alias("place"), F.col(f"_lemmas.{part}").alias("lemma")))
        for place, part in enumerate(PARTS_OF_SPEECH)]
    return found.withColumn("model_lemma", F.coalesce(F.greatest(*options)["lemma"], "token")).drop(
        "_lemmas", *[f"_{column}" for column in model.weights])


def kept_tokens(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``kept`` (letters only, no stop word) and ``lexicon_lemma`` from the lexicon lemmatizer's lookup."""
    found = with_word_facts(rows, "token", lookup, rows.columns)
    return found.withColumn("kept", F.coalesce("letters", F.lit(False)) & ~F.coalesce("is_stop", F.lit(False))).withColumn(
        "lexicon_lemma", F.coalesce("lemma", "token")).drop("word", "is_stop", "lemma")
