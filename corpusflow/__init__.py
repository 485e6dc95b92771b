"""corpusflow: a Spark dataflow that turns text collections into arrival-order TF-IDF scores.

The stages are plain DataFrame functions so that batch jobs and Structured Streaming micro-batches
share one implementation:

* ``sources``    read the message, file and object tables with declared schemas, and write outputs;
* ``functions``  column expressions: UTF-8 repair, record decoding, tokens, TF-IDF arithmetic;
* ``operators``  DataFrame-to-DataFrame steps: deduplication, arrival numbering, running counts,
                 lemmatizing, scoring, top terms, payload offloading, ingest staging;
* ``plans``      whole jobs over a folder of tables, one function per job;
* ``streaming``  the same jobs driven by ``readStream`` and ``foreachBatch`` with versioned state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
