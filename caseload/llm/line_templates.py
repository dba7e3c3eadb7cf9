"""Removal of lines made from one template, such as navigation, notices and log output.

Lines go down a tree of fixed depth: number of tokens, then the leading tokens, with tokens that
hold digits taken as variable. In leaves that several documents share, a token that few lines have
at its place is variable too. What remains is the line's template; lines of templates that recur
across documents are dropped. The more constant text a template has, the fewer documents show that
it isn't chance.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.names import unused_names
from caseload.operators.lookup import broadcast_if_small
from caseload.session import fresh_folder

_BLANK = "\t\x0b\x0c\r"
_VARIABLE = "<*>"
# Up to SHORT constant tokens a template needs the full number of documents, from LONG on just two.
SHORT, LONG = 10, 51
# Leaves are sent to every executor up to this many.
BROADCAST_ROWS = 500_000


def _documents_needed(tokens: Column, min_documents: int) -> Column:
    """How many documents a template with so many constant tokens must have."""
    fall = 2 + (min_documents - 2) * (LONG - tokens) / (LONG - SHORT)
    return F.greatest(F.lit(2), F.least(F.lit(min_documents), F.ceil(fall)))


def drop_template_lines(
    documents: DataFrame,
    min_documents: int = 20,
    leading_tokens: int = 3,
    count_name: str = "dropped_lines",
) -> DataFrame:
    """Returns all rows and columns of ``documents``, with recurring lines taken out of ``text``,
    and ``count_name``, their number, in place of a column that already has this name.

    A template recurs when enough different rows have a line of it. Enough are ``min_documents`` for
    short templates, fewer for longer ones, and two for those of over 50 constant tokens. Fields with
    digits may be any number. Where other variable words outnumber the constant ones, each further
    one takes four times the documents, since common words alone bring lines of prose together. A
    template needs a constant token with a letter. The row with the smallest ``doc_id`` keeps
    its lines, so no passage leaves the corpus altogether. A null text stays null; equal rows are treated alike and count as one document.
    """
    spark = documents.sparkSession
    row_key = F.xxhash64("doc_id", "text")
    # Splitting at single characters is far cheaper than at a pattern, so other white space is made
    # spaces first, in the few texts that have any.
    other_space = reduce(or_, [F.contains("text", F.lit(c)) for c in _BLANK])
    text = F.when(other_space, F.translate("text", _BLANK, " " * len(_BLANK))).otherwise(F.col("text"))
    # Few lines have digits, and only those need the slower expression.
    constant = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", "[^ ]*[0-9][^ ]*", _VARIABLE))
    lines = (
        documents.select(row_key.alias("row"), "doc_id", F.posexplode(F.split(text, "\n", -1)).alias("at", "line"))
        .select("row", "doc_id", "at", F.array_remove(F.split(F.coalesce(constant, "line"), " "), "").alias("tokens"))
        .where(F.size("tokens") > 0)
        .withColumn("leaf", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens)))
    )
    shared = (
        lines.select("leaf", "row", F.size("tokens").alias("size"))
        .distinct()
        .groupBy("leaf", "size")
        .count()
        .where(F.col("count") >= _documents_needed(F.col("size"), min_documents))
        .select("leaf")
    )
    # Stored before the join, so that its size is known and no text is shuffled where it is small.
    path = fresh_folder(spark, "line_templates")
    shared.write.parquet(f"{path}/leaves")
    leaves = broadcast_if_small(spark.read.parquet(f"{path}/leaves"), BROADCAST_ROWS)
    lines.join(leaves, "leaf", "left_semi").distinct().write.parquet(f"{path}/lines")

    # Of each leaf, the constant tokens with their places, as hashes in one row. Lines find theirs there,
    # so only counts of tokens are shuffled.
    lines = spark.read.parquet(f"{path}/lines")
    counts = (
        lines.select("leaf", F.size("tokens").alias("size"), F.posexplode("tokens").alias("place", "token"))
        .where(F.col("token") != _VARIABLE)
        .groupBy("leaf", F.xxhash64("place", "token").alias("token"))
        .agg(F.count("*").alias("count"), F.max("size").alias("size"), F.max(F.col("token").rlike(r"\p{L}")).alias("word"))
        .where(F.col("count") >= _documents_needed(F.col("size"), min_documents))
    )

    def gathered(condition: str) -> Column:
        return F.collect_list(F.when(F.expr(condition), F.col("token")))

    common = f"count >= {min_documents}"
    constants = counts.groupBy("leaf").agg(
        F.collect_list("token").alias("close"),
        gathered("word").alias("close_words"),
        gathered(common).alias("wide"),
        gathered(f"{common} and word").alias("wide_words"),
    )

    def template(constant: str) -> Column:
        """The template of a line if its constant tokens are those of a column."""
        found = F.array_intersect("tokens", constant)
        return F.struct(
            F.xxhash64(found).alias("template"),
            F.size(F.array_intersect("tokens", f"{constant}_words")).cast("long").alias("constants"),
            (F.size("tokens") - F.size(found)).cast("long").alias("variables"),
        )

    # A long line has two templates: one of common tokens only, and a closer one that few lines share.
    fixed = F.filter(F.transform("tokens", lambda t, place: F.when(t != _VARIABLE, F.xxhash64(place, t))), F.isnotnull)
    templates = (
        lines.withColumn("tokens", fixed)
        .join(constants, "leaf")
        .select("leaf", "row", "doc_id", "at", template("wide").alias("wide"), template("close").alias("close"))
        .select("leaf", "row", "doc_id", "at", F.inline(F.array_distinct(F.array("wide", "close"))))
        .where("constants > 0")
    )
    templates.write.parquet(f"{path}/templates")
    templates = spark.read.parquet(f"{path}/templates")
    chance = F.pow(F.lit(4.0), F.greatest(F.lit(0), F.col("variables") - F.col("constants")))
    recurring = (
        templates.groupBy("leaf", "template", "constants", "variables", "row")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("leaf", "template", "constants", "variables")
        .agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "row")).alias("first"))
        .where(F.col("documents") >= chance * _documents_needed(F.col("constants"), min_documents))
        .select("leaf", "template", "first")
    )
    key, at = unused_names(documents, "row", "dropped_at")
    dropped = (
        templates.join(recurring, ["leaf", "template"])
        .where(F.col("row") != F.col("first.row"))
        .groupBy("row")
        .agg(F.collect_set("at").alias(at))
        .withColumnRenamed("row", key)
    )
    joined = documents.withColumn(key, row_key).join(dropped, key, "left")
    kept = F.filter(F.split("text", "\n", -1), lambda _, place: ~F.array_contains(at, place))
    text = F.when(F.col(at).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != count_name],
        F.when(F.col(at).isNull(), 0).otherwise(F.size(at)).alias(count_name),
    )
