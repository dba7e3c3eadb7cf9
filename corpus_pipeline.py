"""Turns a table of raw documents into packed training sequences.

Low-quality documents go first, then lines of recurring templates, near copies and personal data;
what is left is tokenized and packed. Each stage takes the session, the documents that the one
before has left, and the folder of tables; it returns the documents that stay, with the columns
they came with. The last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.line_templates import drop_template_lines
from caseload.llm.names import unused_names
from caseload.llm.packing import pack
from caseload.llm.personal_data import redact_personal_data
from caseload.llm.quality import fit_quality
from caseload.llm.similarity_join import near_duplicates
from caseload.llm.tokens import default_tokenizer_file
from caseload.operators.lookup import broadcast_if_small
from caseload.session import fresh_folder

MIN_QUALITY = 0.3


def _with_length(documents: DataFrame) -> DataFrame:
    """Brings ``n_chars``, where there is one, in line with a changed text."""
    if "n_chars" not in documents.columns:
        return documents
    kind = documents.schema["n_chars"].dataType
    return documents.withColumn("n_chars", F.length("text").cast(kind))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose probability of being good text is at least ``MIN_QUALITY``."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(fit_quality(docs, labels).score() >= MIN_QUALITY)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines of templates that recur across them.

    A document that keeps less than half of its text goes as a whole: it is a copy, or is put together
    from others, and what it says stays in the documents that keep those lines. Its rest would be a
    fragment in which the next stage couldn't recognize a copy.
    """
    before, dropped = unused_names(docs, "before", "dropped")
    found = drop_template_lines(docs.withColumn(before, F.length("text")), count_name=dropped)
    whole = (F.col(dropped) == 0) | (2 * F.length("text") > F.col(before))
    return _with_length(found.where(whole).select(*[F.col(f"`{c}`") for c in docs.columns]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest ``doc_id``. Of rows that
    share a ``doc_id`` one stays. Rows without ``doc_id`` stay."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    left = docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    repeated = broadcast_if_small(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(*[F.col(f"`{c}`") for c in docs.columns])


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_length(redact_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the packed training sequences, with their token ids."""
    return pack(docs, default_tokenizer_file())


STAGES = [
    ("quality", keep_good_documents),
    ("line_templates", drop_recurring_lines),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; returns the packed pieces. Each
    stage's result is stored and read again by the next one."""
    path = fresh_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
