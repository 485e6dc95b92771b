"""Judge URLs by glob rules, all rules at once.

Every glob is laid out as a row of bits, one bit per character, packed into 64-bit words.  Reading one
character of a URL shifts all bits along and masks them with the positions that accept it (Shift-And), so
the cost per character depends on the number of words and not on the number of rules that still match.
A ``*`` stands for any run of characters within a host name or a path segment, ``**`` for any run at all;
both let the bit before them stay set.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm.common import table


@dataclass(frozen=True)
class Rule:
    """Allow or block the URLs that fit one of the globs; ``site`` names a host-and-path rule."""

    action: str
    globs: tuple[str, ...]
    site: str | None = None


def site_rule(action: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and every path that starts as given, like ``org/en/``."""
    return Rule(action, (f"{site}**", f"*.{site}**"), site)


SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)
# Used where no site rule fits: adult, gambling and advertising hosts, and pages without prose.
GENERAL_RULES = (
    Rule("block", ("adult*/**", "*.adult*/**", "*porn*/**", "*casino*/**", "ads.*/**", "*.ads.*/**")),
    Rule("block", ("**/login", "**/login/**", "**/cart/**", "**/wp-admin/**", "**.zip", "**.exe")),
)


class GlobAutomaton:
    """The bit masks of many globs; ``matches`` runs them over a batch of byte strings."""

    def __init__(self, globs: list[str]):
        rows: list[tuple[int, str]] = []  # (accepted byte or -1 for a start, kind of star that follows)
        self.ends = []
        for glob in globs:
            rows.append((-1, ""))
            data = glob.encode()
            at = 0
            while at < len(data):
                if data[at] != ord("*"):
                    rows.append((data[at], ""))
                    at += 1
                    continue
                run = len(data[at:]) - len(data[at:].lstrip(b"*"))
                rows[-1] = (rows[-1][0], "**" if run > 1 or rows[-1][1] == "**" else "*")
                at += run
            self.ends.append(len(rows) - 1)
        self.words = len(rows) // 64 + 1
        self.enter = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        for bit, (byte, star) in enumerate(rows):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if byte < 0:
                self.start[word] |= mask
            else:
                self.enter[byte, word] |= mask
            if star:
                self.stay[:, word] |= mask
            if star == "*":
                self.stay[ord("/"), word] &= ~mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Boolean matrix (texts x globs): which globs fit each whole text."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        offsets = (np.cumsum(lengths) - lengths)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.tile(self.start, (len(texts), 1))
        longest_first = -lengths[order]
        for column in range(int(lengths.max(initial=0))):
            active = int(np.searchsorted(longest_first, -column, side="left"))  # texts not yet at their end
            now, char = state[:active], data[offsets[:active] + column]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.enter[char]) | (now & self.stay[char])
        found = np.empty((len(texts), len(self.ends)), bool)
        for glob, bit in enumerate(self.ends):
            found[order, glob] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) == 1
        return found


def judge_urls(df: DataFrame, site_rules=SITE_RULES, general_rules=GENERAL_RULES, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest site rule that fits, else null) and ``verdict``.

    Without a site rule the first general rule that fits decides, and without any the URL is allowed.  A
    null URL or one without ``://`` has an empty host and path and is blocked.  Input columns of the four
    added names are replaced; repeated rows are judged alike.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r.site)) + list(general_rules)
    globs = [g for r in ranked for g in r.globs]
    owner = np.array([i for i, r in enumerate(ranked) for _ in r.globs])
    automaton = GlobAutomaton(globs)

    @F.arrow_udf("int")
    def first_rule(canonical: pa.Array) -> pa.Array:
        found = automaton.matches([u or b"" for u in canonical.cast(pa.large_binary()).to_pylist()])
        best = np.where(found, owner, len(ranked)).min(axis=1, initial=len(ranked))
        return pa.array(best, pa.int32())

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    source = F.coalesce(F.col(url), F.lit(""))
    sites = F.array(*[F.lit(r.site).cast("string") for r in ranked], F.lit(None).cast("string"))
    actions = F.array(*[F.lit(r.action) for r in ranked], F.lit("allow"))
    judged = (
        df.withColumns({
            "host": F.translate(F.regexp_extract(source, parts, 1), upper, lower),
            "path": F.regexp_extract(source, parts, 2),
        })
        .withColumn("verdict", first_rule(F.concat("host", "path")))
        .withColumn("rule", F.get(sites, F.col("verdict")))
    )
    unusable = (F.col("host") == "") & (F.col("path") == "")
    return judged.withColumn("verdict", F.when(unusable, "block").otherwise(F.get(actions, F.col("verdict"))))


def filter_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
