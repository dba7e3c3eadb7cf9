"""Quality rules with corpus-wide line counts: pages that are little but their host's boilerplate.

A document first has to pass counts over its own text. Each line, without the white space around
it, is hashed and counted over all distinct documents of its host, whether they pass or not. Lines
in more documents than the limit are removed from all but the first passing document that has
them, and a document that loses most of its words this way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.session import fresh_folder

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50


def _repeated_window_words(windows: Column) -> Column:
    """Words in three-word windows that occur twice or more, given the sorted (hash, place)
    pairs of all windows."""
    repeated = F.filter(
        windows,
        lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"]) | (w["hash"] == F.get(windows, i + 1)["hash"]),
    )
    places = F.array_sort(F.transform(repeated, lambda w: w["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
    return F.aggregate(
        places,
        start,
        lambda s, p: F.struct(p.alias("last"), (s["words"] + F.least(F.lit(3), p - s["last"])).alias("words")),
        lambda s: s["words"],
    )


def text_counts(documents: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` and ``lines`` (hash of the normalised line, words in it) to documents."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn(
            "_hashes",
            F.when(
                F.col("n_words") > 3,
                F.transform(
                    F.sequence(F.lit(0), F.size("_words") - 3),
                    lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
                ),
            ),
        )
        .withColumn(
            "_windows",
            F.when(
                F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
                F.array_sort(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))),
            ),
        )
        .withColumn("n_repeat_words", F.coalesce(_repeated_window_words(F.col("_windows")), F.lit(0)).cast("long"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    normalised = F.transform(
        F.transform("_lines", lambda line: F.trim(F.regexp_replace(line, SPACE, " "))),
        lambda line: F.struct(F.xxhash64(F.lower(line)).alias("hash"), F.size(F.split(line, " ")).alias("words")),
    )
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("lines", normalised)
        .drop("_words", "_lines", "_hashes", "_windows")
    )


def apply_line_frequency(
    documents: DataFrame, host: str = "source", max_documents: int = 50, min_share: float = 0.3
) -> DataFrame:
    """Judges every document; returns ``doc_id``, the counts of ``text_counts``, ``removed_words``
    (words in lines over the limit) and ``kept``.

    A line is over the limit when more than ``max_documents`` distinct documents of its ``host``
    have it; exact copies of a text count once, and of the documents that pass the base counts the
    one with the smallest ``doc_id`` keeps the line. A document is kept if it passes the base counts and at least ``min_share``
    of its words remain. A null text has no words and fails; a null host is a host of its own.
    Repeated rows get equal verdicts. Other columns are ignored.
    """
    spark = documents.sparkSession
    path = fresh_folder(spark, "line_frequency")
    rows = documents.select("doc_id", F.col(host).alias("host"), "text", F.xxhash64("text").alias("content"))
    text_counts(rows).drop("text").write.parquet(path)
    counted = spark.read.parquet(path)

    lines = counted.select("host", "doc_id", "content", "base_failed", F.explode("lines").alias("line"))
    lines = lines.groupBy("host", F.col("line.hash").alias("hash"), "doc_id", "content", "base_failed").agg(
        F.sum("line.words").alias("words")
    )
    frequent = (
        lines.groupBy("host", "hash", "content")
        .agg(F.min(F.when(~F.col("base_failed"), F.col("doc_id"))).alias("first"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("documents"), F.min("first").alias("first"))
        .where(F.col("documents") > max_documents)
    )
    same_line = lines["host"].eqNullSafe(frequent["host"]) & (lines["hash"] == frequent["hash"])
    removed = (
        lines.where(~F.col("base_failed"))
        .join(frequent, same_line)
        .where(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "content")
        .agg(F.sum("words").alias("removed_words"))
    )
    left, right = counted.alias("d"), removed.alias("r")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("d.content") == F.col("r.content"))
    gone = F.coalesce("removed_words", F.lit(0))
    return left.join(right, same_row, "left").select(
        "d.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & (F.col("n_words") - gone >= min_share * F.col("n_words"))).alias("kept"),
        gone.alias("removed_words"),
    )
