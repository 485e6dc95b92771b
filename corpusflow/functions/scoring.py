"""TF-IDF arithmetic as column expressions.

tf      = count of the term in a delivery / highest count of any term in that delivery
idf     = ln(N / df), unsmoothed, where N is the document count and df the term's document frequency
tf_idf  = tf * idf, never negative because 1 <= df <= N
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_tf(count: Column, highest_count: Column) -> Column:
    return count.cast("double") / highest_count.cast("double")


def tf_idf(tf: Column, document_count: Column, df: Column) -> Column:
    return tf * F.log(document_count.cast("double") / df.cast("double"))


def comparable(score: Column) -> Column:
    """A score at 13 significant digits.

    Scores equal in exact arithmetic can differ in the last bits of a double; so they still tie.
    """
    scale = F.pow(F.lit(10.0), 12 - F.floor(F.log10(F.abs(score))))
    return F.when(score == 0, score).otherwise(F.rint(score * scale) / scale)


# The same in DuckDB's SQL, for a column ``tf_idf``.
COMPARABLE_SQL = """CASE WHEN tf_idf = 0 THEN 0 ELSE
    round(tf_idf * pow(10, 12 - floor(log10(abs(tf_idf))))) / pow(10, 12 - floor(log10(abs(tf_idf)))) END"""
