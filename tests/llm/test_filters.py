import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpusflow.llm.line_quality import apply_line_rules, repeated_words
from corpusflow.llm.secret_scan import BASE_RULES, candidates, find_secrets, postings, trigram_query
from corpusflow.llm.url_filter import SITE_RULES, GlobAutomaton, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def glob_regex(glob: str) -> re.Pattern:
    parts = re.split(r"(\*+)", glob)
    return re.compile("".join(
        ".*" if len(p) > 1 and p[0] == "*" else "[^/]*" if p == "*" else re.escape(p) for p in parts), re.S)


def test_automaton_agrees_with_regular_expressions():
    rng = random.Random(1)
    make = lambda letters, n: "".join(rng.choices(letters, k=n))
    globs = [make("ab/*", rng.randint(0, 9)) for _ in range(60)] + ["a" * 70 + "*b"]
    urls = [make("ab/", rng.randint(0, 12)) for _ in range(300)] + ["", "a" * 90 + "b"]
    found = GlobAutomaton(globs).matches([u.encode() for u in urls])
    for i, url in enumerate(urls):
        for k, glob in enumerate(globs):
            assert found[i, k] == bool(glob_regex(glob).fullmatch(url)), (url, glob)


def test_longest_site_rule_decides(spark):
    urls = [
        "https://EN.Example.org/en/12?q=/es/", "http://example.org/es/", "http://example.org/fr", "x://notexample.org/en/1",
        "http://a.com/fr/1#x", "http://a.com/de/", "http://a.net/a.org/", "http://a.org", "no address", None, "://", "http://casino1.net/a",
        "a://b.com?x=c://d.org/", "http://com/fr/",
    ]
    df = judge_urls(spark.createDataFrame([(u, "old", 1) for u in urls], "url string, host string, rule int"))
    got = {r["url"]: r for r in df.collect()}
    assert len(got) == len(urls)
    for url in urls:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [r for r in SITE_RULES for h, p in [(r.site[:r.site.index("/")], r.site[r.site.index("/"):])]
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, key=lambda r: len(r.site), default=None)
        row = got[url]
        assert (row["host"], row["path"], row["rule"]) == (host, path, best and best.site), url
        if best:
            assert row["verdict"] == best.action
    assert got["http://casino1.net/a"]["verdict"] == got[None]["verdict"] == "block"
    assert got["http://a.net/a.org/"]["verdict"] == "allow"


# The credentials below are made up for the test.
SECRETS = [
    "password=hunter2hunter2", "Token: 'abcdef'", "secret=token=abcdefgh1", "secret: token: abcdefgh", "AKIA" + "Z" * 12,
    "AKIA" + "Z" * 11, "AKIAAKIA" + "Q" * 9, "ab" * 16, "é😀 api_key = \"0123456789abcdef0123456789abcdef\" é APIKEY:xxxxxxxxx",
    "g" + "f" * 31, None, "", "PASSWD=" + "a1" * 3000, "-----BEGIN RSA PRIVATE KEY-----", "pass word=abcdefghij", "toKen=ABCDEFGHIJ",
] + ["word " * 50 + "secret=abcdefgh " * 40]


def test_secrets_agree_with_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(SECRETS)], "id int, text string, secrets string")
    plain = [
        (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
        (re.compile("AKIA[A-Z0-9]+"), 0, 16), (re.compile("[0-9a-f]+"), 0, 32)]
    for row in find_secrets(df).collect():
        text = SECRETS[row["id"]] or ""
        want = sorted((m.start(), k, m.end()) for k, (p, g, n) in enumerate(plain) for m in p.finditer(text) if len(m[g]) >= n)
        assert [tuple(s) for s in row["secrets"] if s["kind"] < 3] == want, text[:60]
        assert any(s["kind"] == 3 for s in row["secrets"]) == ("PRIVATE" in text)


def test_trigrams_are_mandatory():
    assert trigram_query(BASE_RULES[1].pattern) == [[["aki", "kia"]]]
    assert trigram_query(BASE_RULES[2].pattern) == []
    (names,) = trigram_query(BASE_RULES[0].pattern)
    assert ["ass", "pas", "ssw", "swd"] in names and ["ken", "oke", "tok"] in names
    assert not any('"' in t for group in names for t in group), "a quote may follow, but need not"


def test_candidates_meet_every_clause(spark):
    texts = ["xABCx", "abcd", "bcd abc", None, "", "abcd", "a.c x", "é" * 5000 + "abc bcd"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    index = postings(df, ["abc", "bcd", "a.c"]).withColumnRenamed("content", "hash")
    hashes = df.select("text", F.xxhash64("text").alias("hash"))
    held = {(r["trigram"], r["text"]) for r in index.join(hashes, "hash").collect()}
    assert held == {(t, x) for t in ("abc", "bcd", "a.c") for x in texts if x and t in x.lower()}
    both_or_dot = [[[["abc"]], [["bcd"]]], [[["a.c"]]]]
    found = candidates(index.withColumnRenamed("hash", "content"), both_or_dot).withColumnRenamed("content", "hash")
    assert {r["text"] for r in found.join(hashes, "hash").collect()} == {"abcd", "bcd abc", "a.c x", texts[-1]}


def test_spans_of_many_secrets_and_full_bitmaps(spark):
    # The credential is made up for the test.
    df = spark.createDataFrame([("secret=abcdefgh1 é " * 30_000,), ("no secret",)], "text string")
    for bits in (15, 27):
        many, none = (r["secrets"] for r in find_secrets(df, filter_bits=bits).orderBy(F.length("text").desc()).collect())
        assert [tuple(s) for s in many] == [(19 * i, 0, 19 * i + 16) for i in range(30_000)] and not none


def test_line_measures(docs, texts):
    got = defaultdict(list)
    for r in apply_line_rules(docs).collect():
        got[r["doc_id"]].append(r)
    assert sum(map(len, got.values())) == len(texts) + 3
    for i, text in enumerate(texts):
        text, row = text or "", min(got[i], key=lambda r: r["n_words"] != len(WORD.findall(texts[i] or "")))
        found = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        assert row["n_words"] == len(found) and row["word_chars"] == sum(map(len, found))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered) == repeated_words(found)
        assert row["base_failed"] == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (row["kept"] and row["base_failed"])


def test_lines_of_many_documents_go(spark, no_docs):
    own = lambda i: " ".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest()[:7] for k in range(60))
    menu = "\n".join(" ".join(f"menu{k}x{j}" for j in range(20)) for k in range(4))
    rows = [(i, f"{menu}\n{own(i)[:40]}", "a") for i in range(12)] + [(20 + i, f"{menu[:150]}\n{own(i)}", "a") for i in range(3)]
    rows += [(40, f"{menu}\n{own(40)[:40]}", "b")] + [(50 + i, own(99), "c") for i in range(12)]
    kept = {r["doc_id"]: r["kept"] for r in apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=5).collect()}
    assert not any(kept[i] for i in range(12))
    assert all(kept[i] for i in (20, 21, 22, 40)), "text of their own, and a source where the menu is rare"
    assert all(kept[50 + i] for i in range(12)), "copies of one text count once"
    assert apply_line_rules(no_docs).count() == 0


@pytest.mark.parametrize("job", [find_secrets])
def test_empty_tables(no_docs, job):
    assert job(no_docs).count() == 0
