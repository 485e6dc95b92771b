"""Lemmas guessed from endings: held-out words of the lexicon, and texts with words it lacks."""

from __future__ import annotations

from corpusflow.operators.endings import completed_lexicon, guess_lemmas, learn_endings, lexicon_words
from corpusflow.plans import texts
from corpusflow.plans.unknown_words import lemmatize_unknown_words, lemmatize_with_guesses


def test_longest_ending_decides(spark):
    # Made-up words: "-ed" goes, but not after "-ne", and one odd pair is no rule.
    forms = [(f"w{k}a{x}ed", f"w{k}a{x}") for k in range(10) for x in "bcd"] + [(f"{k}oned", f"{k}one") for k in "bcdfghjklmp"]
    lexicon = spark.createDataFrame(forms + [("went", "go")], "form string, lemma string")
    endings = learn_endings(lexicon_words(lexicon))
    asked = spark.createDataFrame([(w,) for w in ("zzabed", "stoned", "spent", "", "é", None, "stoned")], "word string")
    got = {r["form"]: r["lemma"] for r in completed_lexicon(lexicon, endings, asked).collect()}
    assert (got["zzabed"], got["stoned"], got["spent"], got[""], got["é"], got["went"]) == ("zzab", "stone", "spent", "", "é", "go")
    nothing = learn_endings(lexicon_words(lexicon.where("false")))
    assert [r["guess"] for r in guess_lemmas(asked.where("word = 'spent'"), nothing).collect()] == ["spent"]
