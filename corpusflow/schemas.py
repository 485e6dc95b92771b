"""Declared schemas of every input table and output record.  Nothing is inferred."""

from pyspark.sql import types as T

# -- input tables -------------------------------------------------------------------------------

STOP_WORDS = "word STRING"
LEMMA_FORMS = "form STRING, lemma STRING"
TAGGED_FORMS = "form STRING, noun STRING, verb STRING, adjective STRING"
TAG_WEIGHTS = "feature STRING, noun BIGINT, verb BIGINT, adjective BIGINT"
CORPUS_FILES = "path STRING, modified_at TIMESTAMP, length BIGINT, content BINARY"
BUCKET_OBJECTS = (
    "uri STRING, bucket STRING, object_key STRING, stored_at TIMESTAMP, size BIGINT, body BINARY"
)
POINTER_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY"
)
TEXT_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, "
    "value_uri STRING"
)
LEMMA_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, document STRING, "
    "lemmas ARRAY<STRING>"
)
TERM_FREQUENCY_MESSAGES = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, term STRING, "
    "document STRING, tf DOUBLE, document_count BIGINT"
)
DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BENCHMARK = "item_id BIGINT, text STRING"

TABLES = {
    "stop_words": STOP_WORDS,
    "lemma_forms": LEMMA_FORMS,
    "tagged_forms": TAGGED_FORMS,
    "tag_weights": TAG_WEIGHTS,
    "corpus_files": CORPUS_FILES,
    "bucket_objects": BUCKET_OBJECTS,
    "pointer_messages": POINTER_MESSAGES,
    "text_messages": TEXT_MESSAGES,
    "lemma_messages": LEMMA_MESSAGES,
    "term_frequency_messages": TERM_FREQUENCY_MESSAGES,
    "documents": DOCUMENTS,
    "benchmark": BENCHMARK,
}

SCORE_COLUMNS = ["seq", "document", "term", "tf", "df", "document_count", "tf_idf"]
