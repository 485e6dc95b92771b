"""Jobs over the text topic capture (``text_messages``): decoding, dead letters, lemmatizing, payloads.

A text record's encoded value is ``value``, or, when that is null, the body of the object named by
``value_uri`` (offloaded).  A record becomes a dead letter, first reason that applies, when

* ``null_key``:     its key is null;
* ``undecodable``:  the encoded value is null, or not UTF-8 JSON of an object whose ``content`` is a
                    string (extra fields are ignored);
* ``too_long``:     its content exceeds ``MAX_CONTENT_CHARS`` characters.

Every other record yields its ordered lemma list, empty lists included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.codec import decode_status, encode_text_record, text_record_content
from corpusflow.functions.text import MAX_CONTENT_CHARS, utf8_text
from corpusflow.operators.lemmatize import (
    alphabetic_token_lists,
    lemma_lookup,
    lemmatize,
    token_lists,
    without_stop_words,
)
from corpusflow.operators.records import RECORD_KEY, distinct_records
from corpusflow.session import work_dir
from corpusflow.sources.objects import resolve
from corpusflow.sources.tables import read_table
from corpusflow.sources.topics import read_keyed_output, write_keyed

DESCRIPTION = "Could not process text"
LEMMA_TOPIC = "corpus-lemmas"


def restore_values(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Replace a null ``value`` by the body of the object named by ``value_uri``; fail if missing."""
    inline = records.filter(F.col("value").isNotNull() | F.col("value_uri").isNull())
    offloaded = records.filter(F.col("value").isNull() & F.col("value_uri").isNotNull())
    restored = resolve(offloaded, "value_uri", objects, "_restored", "offloaded value")
    restored = restored.withColumn("value", F.col("_restored")).drop("_restored")
    return inline.unionByName(restored)


def restored_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct text records with offloaded values brought back inline."""
    messages = read_table(spark, tables_dir, "text_messages")
    objects = read_table(spark, tables_dir, "bucket_objects")
    return restore_values(distinct_records(messages), objects)


def classified(records: DataFrame) -> DataFrame:
    """Add ``document``, ``content`` (decoded text or null) and ``reason`` (null when processable).

    The content is generated as a row, so that a filter on what derives from it doesn't decode each value again.
    """
    content = F.struct(text_record_content(F.col("value")).alias("content"))
    return (
        records.select("*", F.inline_outer(F.array(content)))
        .withColumn("document", utf8_text(F.col("key")))
        .withColumn(
            "reason",
            F.when(F.col("key").isNull(), F.lit("null_key"))
            .when(F.col("content").isNull(), F.lit("undecodable"))
            .when(F.length("content") > MAX_CONTENT_CHARS, F.lit("too_long")),
        )
    )


def dead_letters(classified_records: DataFrame) -> DataFrame:
    return classified_records.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY,
        "document",
        utf8_text(F.col("value")).alias("input_value"),
        F.lit(DESCRIPTION).alias("description"),
        "reason",
    )


def lemma_lists(classified_records: DataFrame, lookup: DataFrame) -> DataFrame:
    ok = classified_records.filter(F.col("reason").isNull())
    return lemmatize(ok, RECORD_KEY, "content", lookup, carry=["timestamp", "document"])


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemma_lookup(read_table(spark, tables_dir, "stop_words"), read_table(spark, tables_dir, "lemma_forms"))


def lemmatize_text_records(
    records: DataFrame, lookup: DataFrame, out_dir: str, run: str | int = 0, lists=lemma_lists
) -> tuple[DataFrame, DataFrame]:
    """Lemmatize restored distinct text records; write lemma lists and dead letters keyed by document.

    ``lists`` turns classified records and the lookup into lemma lists.  Returns ``(lemma_lists, dead_letters)`` read back from the written outputs.
    """
    spark = records.sparkSession
    c = classified(records)
    write_keyed(lists(c, lookup).select("document", *RECORD_KEY, "timestamp", "lemmas"),
                f"{out_dir}/{LEMMA_TOPIC}", "document", run)
    write_keyed(dead_letters(c), f"{out_dir}/dead-letters", "document", run)
    lemmas = read_keyed_output(spark, f"{out_dir}/{LEMMA_TOPIC}").filter(F.col("run") == str(run))
    dead = read_keyed_output(spark, f"{out_dir}/dead-letters").filter(F.col("run") == str(run))
    return lemmas.drop("key", "run"), dead.drop("key", "run")


def text_outcomes(lemmas: DataFrame, dead: DataFrame) -> DataFrame:
    """Lemma lists and dead letters as rows of one table."""
    ok = lemmas.select(*RECORD_KEY, "document", "lemmas",
                       F.lit(None).cast("string").alias("input_value"),
                       F.lit(None).cast("string").alias("description"))
    bad = dead.select(*RECORD_KEY, "document", F.lit(None).cast("array<string>").alias("lemmas"),
                      "input_value", "description")
    return ok.unionByName(bad)


def lemmatize_text_messages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each text record as its lemma list, or as a dead letter with its input and a description."""
    out_dir = out_dir or work_dir(spark, "lemmatize_text_messages")
    return text_outcomes(*lemmatize_text_records(
        restored_text_records(spark, tables_dir), lexicon(spark, tables_dir), out_dir))


def route_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The text records the lemmatizer cannot process, with their input and the reason."""
    out_dir = out_dir or work_dir(spark, "route_dead_letters")
    dead = dead_letters(classified(restored_text_records(spark, tables_dir)))
    write_keyed(dead, f"{out_dir}/dead-letters", "document")
    return read_keyed_output(spark, f"{out_dir}/dead-letters").drop("key", "run")


def plain_text(value: Column) -> Column:
    """A value that is the text itself: valid UTF-8, not too long and no JSON object; else null."""
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    return F.when((F.length(text) <= MAX_CONTENT_CHARS) & ~text.rlike(r"\A[ \t\r\n]*\{"), text)


def recover_dead_letters(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lemmatizer's dead letters, reprocessed: texts sent as plain strings get their lemmas after all.

    Recovered lists are appended to the lemma topic, the others stay dead letters.
    """
    out_dir = out_dir or work_dir(spark, "recover_dead_letters")
    dead = classified(restored_text_records(spark, tables_dir)).filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, "timestamp", "document", "value", "reason",
        F.when(F.col("key").isNotNull(), plain_text(F.col("value"))).alias("content"))
    lemmas = lemmatize(dead.filter(F.col("content").isNotNull()), RECORD_KEY, "content", lexicon(spark, tables_dir),
                       carry=["timestamp", "document"])
    write_keyed(lemmas, f"{out_dir}/{LEMMA_TOPIC}", "document")
    write_keyed(dead_letters(dead.filter(F.col("content").isNull())), f"{out_dir}/dead-letters", "document")
    recovered = read_keyed_output(spark, f"{out_dir}/{LEMMA_TOPIC}").select(
        *RECORD_KEY, "document", F.lit(True).alias("recovered"), "lemmas")
    lost = read_keyed_output(spark, f"{out_dir}/dead-letters").select(
        *RECORD_KEY, "document", F.lit(False).alias("recovered"), F.lit(None).cast("array<string>").alias("lemmas"))
    return recovered.unionByName(lost)


def dead_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters by reason: records and distinct non-null document keys."""
    c = classified(restored_text_records(spark, tables_dir)).filter(F.col("reason").isNotNull())
    return c.groupBy("reason").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("key").alias("documents"))


def decode_text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text record's document, decode status and content, without restoring offloaded values."""
    recs = distinct_records(read_table(spark, tables_dir, "text_messages"))
    status = decode_status(F.col("value"), F.col("value_uri"))
    return recs.select(
        *RECORD_KEY,
        utf8_text(F.col("key")).alias("document"),
        status.alias("status"),
        F.when(status == "ok", text_record_content(F.col("value"))).alias("content"),
    )


def decodable_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records whose restored value decodes to a string content (null keys included)."""
    return classified(restored_text_records(spark, tables_dir)).filter(F.col("content").isNotNull())


def tokenize_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered word tokens of each decodable text, before any filtering."""
    return token_lists(decodable_texts(spark, tables_dir), "content").select(*RECORD_KEY, "tokens")


def keep_alphabetic_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-only tokens of each decodable text, lower-cased."""
    return alphabetic_token_lists(decodable_texts(spark, tables_dir), "content").select(*RECORD_KEY, "tokens")


def drop_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter-only lower-cased tokens of each decodable text without the supplied stop words."""
    return without_stop_words(decodable_texts(spark, tables_dir), RECORD_KEY, "content",
                              read_table(spark, tables_dir, "stop_words"))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma list of each decodable text: stop words dropped, forms mapped to lemmas."""
    return lemmatize(decodable_texts(spark, tables_dir), RECORD_KEY, "content", lexicon(spark, tables_dir))


def restore_offloaded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text record with its value inline; an offloaded value without its object fails the job."""
    return restored_text_records(spark, tables_dir).select(*RECORD_KEY, "key", "value")


def latest_text_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic read as a changelog: each document's latest record, deletions removed."""
    recs = distinct_records(read_table(spark, tables_dir, "text_messages")).filter(F.col("key").isNotNull())
    version = F.struct("timestamp", "topic", "partition", "offset")
    latest = recs.groupBy(utf8_text(F.col("key")).alias("document")).agg(
        F.max_by(F.struct("timestamp", "partition", "offset", "value", "value_uri"), version).alias("_l"))
    return latest.select("document", "_l.*").filter(
        F.col("value").isNotNull() | F.col("value_uri").isNotNull())


def encode_texts(objects: DataFrame, as_text: bool = False) -> DataFrame:
    """Keyed text messages of staged objects: plain strings by default, text records when asked."""
    content = utf8_text(F.col("body"))
    value = encode_text_record(F.col("content")) if as_text else F.col("content").cast("binary")
    return objects.select(F.col("uri").cast("binary").alias("key"), content.alias("content")).withColumn(
        "value", value)


def encode_text_records(spark: SparkSession, tables_dir: str, as_text: bool = False) -> DataFrame:
    """Staged texts (bucket corpus-landing, keys under inbox/) as keyed text messages."""
    objects = read_table(spark, tables_dir, "bucket_objects").filter(
        (F.col("bucket") == "corpus-landing") & F.col("object_key").startswith("inbox/"))
    return encode_texts(objects, as_text)


# -- the results in plain SQL (DuckDB dialect, tables registered as views under their own names) --

_RESTORED_TEXTS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_messages)
SELECT r.topic, r."partition", r."offset", r."timestamp", r.key,
       coalesce(r.value, o.body) AS value, r.value_uri
FROM recs r LEFT JOIN bucket_objects o ON r.value IS NULL AND o.uri = r.value_uri
"""

CLASSIFIED_TEXTS_SQL = f"""
WITH r AS ({_RESTORED_TEXTS_SQL}),
d AS (SELECT *, try(decode(value)) AS s FROM r),
c AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
                        AND json_type(s, '$.content') = 'VARCHAR'
                   THEN json_extract_string(s, '$.content') END AS content
    FROM d
)
SELECT *, CASE WHEN key IS NULL THEN 'null_key'
               WHEN content IS NULL THEN 'undecodable'
               WHEN length(content) > {MAX_CONTENT_CHARS} THEN 'too_long' END AS reason
FROM c
"""

DEAD_LETTER_COUNTS_SQL = f"""
SELECT reason, count(*)::BIGINT AS records, count(DISTINCT key)::BIGINT AS documents
FROM ({CLASSIFIED_TEXTS_SQL}) WHERE reason IS NOT NULL GROUP BY reason
"""

DECODE_TEXT_RECORDS_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_messages),
d AS (SELECT *, try(decode(value)) AS s, try(decode(key)) AS document FROM recs),
c AS (
    SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
                        AND json_type(s, '$.content') = 'VARCHAR'
                   THEN json_extract_string(s, '$.content') END AS content
    FROM d
)
SELECT topic, "partition", "offset", document,
       CASE WHEN value IS NULL AND value_uri IS NOT NULL THEN 'offloaded'
            WHEN content IS NOT NULL THEN 'ok' ELSE 'undecodable' END AS status,
       content
FROM c
"""

RESTORE_OFFLOADED_PAYLOADS_SQL = f"""
SELECT topic, "partition", "offset", key, value FROM ({_RESTORED_TEXTS_SQL})
"""

LATEST_TEXT_BY_DOCUMENT_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_messages WHERE key IS NOT NULL),
l AS (
    SELECT decode(key) AS document,
           arg_max({'timestamp': "timestamp", 'partition': "partition", 'offset': "offset",
                    'value': value, 'value_uri': value_uri},
                   ("timestamp", topic, "partition", "offset")) AS v
    FROM recs GROUP BY key
)
SELECT document, v.timestamp AS "timestamp", v.partition AS "partition", v.offset AS "offset",
       v.value AS value, v.value_uri AS value_uri
FROM l WHERE v.value IS NOT NULL OR v.value_uri IS NOT NULL
"""

# Lower-casing as the JVM does it for the two cases where engines differ: a dotted capital I keeps
# its dot as a combining mark, and a capital sigma ending a word becomes the final form.
JAVA_LOWER = "lambda t: CASE WHEN suffix(t, 'Σ') AND length(t) > 1 THEN lower(replace(left(t, length(t) - 1), 'İ', 'i̇')) || 'ς' ELSE lower(replace(t, 'İ', 'i̇')) END"

_TEXT_TOKENS_SQL = rf"""
SELECT topic, "partition", "offset",
       list_filter(
           list_transform(
               regexp_extract_all(content, '[\p{{L}}\p{{M}}\p{{N}}]+(?:[''’]\p{{L}}+)?'),
               lambda t: regexp_replace(t, '(?i)(?:n[''’]t|[''’](?:s|m|d|ll|re|ve))$', '')),
           lambda t: length(t) > 0) AS tokens
FROM ({CLASSIFIED_TEXTS_SQL}) WHERE content IS NOT NULL
"""

TOKENIZE_TEXTS_SQL = _TEXT_TOKENS_SQL

KEEP_ALPHABETIC_TOKENS_SQL = rf"""
SELECT topic, "partition", "offset",
       list_transform(list_filter(tokens, lambda t: regexp_full_match(t, '\p{{L}}+')),
                      {JAVA_LOWER}) AS tokens
FROM ({_TEXT_TOKENS_SQL})
"""

_TEXT_LEMMAS_TEMPLATE = """
WITH toks AS (
    SELECT c.topic, c."partition", c."offset", c."timestamp", decode(c.key) AS document,
           list_transform(list_filter(t.tokens, lambda x: regexp_full_match(x, '\\p{{L}}+')),
                          {lower}) AS tokens
    FROM ({classified}) c JOIN ({tokens}) t USING (topic, "partition", "offset")
    WHERE {which}
), flat AS (
    SELECT topic, "partition", "offset", unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM toks
), mapped AS (
    SELECT f.topic, f."partition", f."offset", f.pos, coalesce(l.lemma, f.tok) AS lemma
    FROM flat f LEFT JOIN stop_words s ON s.word = f.tok LEFT JOIN lemma_forms l ON l.form = f.tok
    WHERE s.word IS NULL
)
SELECT t.topic, t."partition", t."offset", t."timestamp", t.document,
       coalesce(list(m.lemma ORDER BY m.pos) FILTER (WHERE m.lemma IS NOT NULL), []) AS lemmas
FROM toks t LEFT JOIN mapped m USING (topic, "partition", "offset")
GROUP BY t.topic, t."partition", t."offset", t."timestamp", t.document
"""


def _text_lemmas_sql(which: str) -> str:
    return _TEXT_LEMMAS_TEMPLATE.format(classified=CLASSIFIED_TEXTS_SQL, tokens=_TEXT_TOKENS_SQL,
                                        lower=JAVA_LOWER, which=which)


# Lemma lists of every decodable text (dead letters for a null key or a long text included) ...
LEMMATIZE_TOKENS_SQL = (
    f'SELECT topic, "partition", "offset", lemmas FROM ({_text_lemmas_sql("c.content IS NOT NULL")})'
)
# ... and of the texts the lemmatizer processes.
_TEXT_LEMMAS_SQL = _text_lemmas_sql("c.reason IS NULL")

# Dead letters with ``content`` = the whole value where that is a plain string.
_PLAIN_DEAD_LETTERS_SQL = rf"""
SELECT * REPLACE (CASE WHEN key IS NOT NULL AND length(s) <= {MAX_CONTENT_CHARS}
                            AND NOT regexp_matches(s, '^[ \t\r\n]*\{{') THEN s END AS content)
FROM ({CLASSIFIED_TEXTS_SQL}) WHERE reason IS NOT NULL
"""

RECOVER_DEAD_LETTERS_SQL = f"""
WITH l AS ({_TEXT_LEMMAS_TEMPLATE.format(
    classified=_PLAIN_DEAD_LETTERS_SQL, lower=JAVA_LOWER, which="true",
    tokens=_TEXT_TOKENS_SQL.replace(CLASSIFIED_TEXTS_SQL, _PLAIN_DEAD_LETTERS_SQL))})
SELECT d.topic, d."partition", d."offset", decode(d.key) AS document, l.lemmas IS NOT NULL AS recovered, l.lemmas
FROM ({_PLAIN_DEAD_LETTERS_SQL}) d LEFT JOIN l USING (topic, "partition", "offset")
"""

TEXT_SCORES_SQL = f"""
WITH d AS (SELECT *, row_number() OVER (ORDER BY "timestamp", topic, "partition", "offset") AS seq
           FROM ({_TEXT_LEMMAS_SQL})),
t AS (SELECT seq, document, unnest(lemmas) AS term FROM d),
c AS (SELECT seq, document, term, count(*) AS cnt FROM t GROUP BY ALL),
tf AS (SELECT *, cnt / max(cnt) OVER (PARTITION BY seq) AS tf FROM c),
dfs AS (SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM tf)
SELECT seq::BIGINT AS seq, document, term, tf, df::BIGINT AS df, seq::BIGINT AS document_count,
       tf * ln(seq / df) AS tf_idf
FROM dfs
"""
