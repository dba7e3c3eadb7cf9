"""Jobs over a folder of tables: each applies one operator to the whole ``documents`` table."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.llm.best_fit import pack_whole
from caseload.llm.divergence import audit_sources
from caseload.llm.exact_dedup import DigestIndex, text_digest
from caseload.llm.line_frequency import apply_line_frequency
from caseload.llm.line_templates import drop_template_lines
from caseload.llm.packing import pack
from caseload.llm.personal_data import KINDS, find_personal_data
from caseload.llm.quality import fit_quality
from caseload.llm.segmentation import best_segmentations, decode, default_piece_model
from caseload.llm.similarity_join import near_duplicates
from caseload.llm.token_files import read_token_files, write_token_files
from caseload.llm.tokens import default_tokenizer_file
from caseload.llm.toxicity import fit_toxicity
from caseload.session import fresh_folder


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document stands where in the packed training sequences."""
    pieces = pack(_documents(spark, data_dir), default_tokenizer_file())
    return pieces.select(
        "doc_id",
        "start",
        F.expr("length(ids) div 4").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def few_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which piece of which document stands where when whole documents fill as few sequences as
    possible."""
    return pack_whole(_documents(spark, data_dir), default_tokenizer_file()).drop("ids")


@F.arrow_udf(T.LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    data, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(data[a:b].data) for a, b in pairwise(ends)], pa.int64())


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reports each document as read back from them."""
    path = fresh_folder(spark, "token_files")
    write_token_files(_documents(spark, data_dir), path, default_tokenizer_file())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            data, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b].data) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield batch.drop_columns("ids").append_column("ids_crc32", pa.array(sums, pa.int64()))

    return read_token_files(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def line_frequency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules on their own counts and on their host's lines."""
    return apply_line_frequency(_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for each text. The table is added to a new index in two batches,
    the larger ids first, so that the largest id stands for a text. Rows without an id come last;
    they stay where no other row has their text."""
    path = fresh_folder(spark, "exact_duplicates")
    _documents(spark, data_dir).select("doc_id", text_digest().alias("digest")).write.parquet(f"{path}/digests")
    digests = spark.read.parquet(f"{path}/digests")
    index = DigestIndex(spark, f"{path}/index")
    middle = digests.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0] or 0
    index.add(digests.where(F.col("doc_id") > middle))
    index.add(digests.where((F.col("doc_id") <= middle) | F.col("doc_id").isNull()))
    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    groups = index.read().withColumnRenamed("doc_id", "keep_id").join(sizes, "digest")
    # Stored, so that both sides of the next join are shuffled and Spark can split a group of copies.
    groups.write.parquet(f"{path}/groups")
    return digests.join(spark.read.parquet(f"{path}/groups"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def lines_without_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines of templates that recur across documents."""
    return drop_template_lines(_documents(spark, data_dir))


def _held_out() -> Column:
    """Whether a document is kept for measuring, never for learning: a fifth of all, by id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _learning_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where(~_held_out()).select("doc_id", F.col(label).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being good text, learned from the labelled ones."""
    documents = _documents(spark, data_dir)
    model = fit_quality(documents, _learning_labels(spark, data_dir, "quality"))
    return documents.select("doc_id", _held_out().alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic and its toxic passages, learned from the
    labelled documents."""
    documents = _documents(spark, data_dir)
    model = fit_toxicity(documents, _learning_labels(spark, data_dir, "toxic"))
    found = documents.select("doc_id", _held_out().alias("held_out"), model.passages_of().alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.passages"
    )


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, by start and then by kind in the order of ``KINDS``."""
    order = F.create_map(*[x for n, kind in enumerate(KINDS) for x in (F.lit(kind), F.lit(n))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data: counts and digest of the usual forms, and all spans."""
    found = find_personal_data(_documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_span_text(F.col("known")), 256).alias("base_sha256"),
        _span_text(F.concat("known", "added")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies: 85 % of their four-word shingles in common."""
    return near_duplicates(_documents(spark, data_dir), n=4, percent=85)


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document into pieces: how many pieces and which score,
    with digests of the ids and of the text decoded from them."""
    model_file = default_piece_model()
    decoded = decode(best_segmentations(_documents(spark, data_dir), model_file), model_file)
    return decoded.select(
        "doc_id",
        "rank",
        "score",
        F.size("ids").alias("n_pieces"),
        _ids_crc32("ids").alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return audit_sources(_documents(spark, data_dir))
