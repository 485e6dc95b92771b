"""Column expressions for decoding and tokenizing text.

All patterns go through the Column API (``F.lit``), never through SQL string literals, so that the
``\\p{..}`` classes keep their backslashes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of letters, combining marks and digits, optionally followed by one
# apostrophe (ASCII or U+2019) and the letters after it.
TOKEN_PATTERN = "[\\p{L}\\p{M}\\p{N}]+(?:['’]\\p{L}+)?"

# English clitics removed from the end of a token, with either apostrophe and in any case:
# n't, 's, 'm, 'd, 'll, 're, 've.
CLITIC_PATTERN = "(?i)(?:n['’]t|['’](?:s|m|d|ll|re|ve))$"

# A token kept for lemmatizing is made only of letters (Unicode category L).
LETTERS_ONLY_PATTERN = "^\\p{L}+$"

# A token as above, with group 1 set to what is left of it without its clitic, if that is letters only.
LETTER_WORD_PATTERN = (
    "(?:("
    "\\p{L}++(?![\\p{M}\\p{N}'’])"
    "|\\p{L}++(?=['’](?:(?i:s|m|d|ll|re|ve)(?!\\p{L})|\\P{L}|\\z))"
    "|\\p{L}+(?=(?i:n)['’](?i:t)(?!\\p{L}))"
    ")[\\p{L}\\p{M}\\p{N}]*+|[\\p{L}\\p{M}\\p{N}]++)(?:['’]\\p{L}++)?+"
)

# Longest content, in characters, that the lemmatizer accepts; longer texts become dead letters.
MAX_CONTENT_CHARS = 1_000_000


def utf8_text(binary: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def tokens(content: Column) -> Column:
    """Ordered word tokens with clitics stripped; case and Unicode form are kept."""
    raw = F.regexp_extract_all(content, F.lit(TOKEN_PATTERN), 0)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, F.lit(CLITIC_PATTERN), F.lit("")))
    return F.filter(stripped, lambda t: F.length(t) > 0)


def alphabetic_tokens(token_list: Column) -> Column:
    """Keep tokens made only of letters and lower-case them; mixed tokens are dropped whole."""
    kept = F.filter(token_list, lambda t: t.rlike(LETTERS_ONLY_PATTERN))
    return F.transform(kept, lambda t: F.lower(t))


def letter_words(content: Column) -> Column:
    """``alphabetic_tokens(tokens(content))`` joined by spaces, from one pass over the text.

    No function is called per token, and a space keeps the words apart where lower case depends on the context.
    """
    found = F.regexp_extract_all(content, F.lit(LETTER_WORD_PATTERN), 1)
    return F.lower(F.array_join(F.array_remove(found, ""), " "))
