"""Personal data in texts: fixed forms, and identifiers that the contexts of those reveal.

E-mail addresses, IP addresses, card and phone numbers in their usual forms are the seeds. The
words around them are lexical patterns. Patterns and the values they surround form a graph, on
which Spark scores both in turns: a pattern by the known values among all it surrounds, a value
by its patterns. Patterns that end with high confidence mark values of other forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.llm.names import unused_names
from caseload.session import fresh_folder

KINDS = ("email", "ip", "card", "phone")
MIN_VALUES = 3
MIN_CONFIDENCE = 0.7

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Values of other forms that a context may prove to be personal data.
_NUMBER = re.compile(r"[0-9][0-9() ./-]*[0-9]")
_SPELT = re.compile(r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++", re.I)
MIN_DIGITS = 6

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def known_spans(text: str) -> list[Span]:
    """Seeds in a text as (kind, start, end), by start and then in the order of ``KINDS``."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m.groups()]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    found = [m.span() for m in _NUMBER.finditer(text) if len(_digits(m[0])) >= MIN_DIGITS]
    lower = text.lower()
    if "(at)" in lower or "[at]" in lower:
        found += [m.span() for m in _SPELT.finditer(text)]
    taken = [(start, end) for _, start, end in known]
    out: list[tuple[int, int]] = []
    for start, end in sorted(found):
        inside_word = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        if not inside_word and not any(s < end and start < e for s, e in [*taken, *out[-1:]]):
            out.append((start, end))
    return out


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The two words before a value; the word before and the word after it."""
    before = text[max(0, start - 100) : start].lower().split()[-2:]
    after = text[end : end + 50].lower().split()[:1]
    out = [" ".join(before) + " _"] if len(before) == 2 else []
    return out + [f"{before[-1]} _ {after[0]}"] if before and after else out


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for text in batch.text:
            text = text or ""
            known = known_spans(text)
            spans = [*known, *((None, *span) for span in _candidates(text, known))]
            found.append(
                [
                    {"kind": k, "start": s, "end": e, "value": text[s:e].lower(), "patterns": _patterns(text, s, e)}
                    for k, s, e in spans
                ]
            )
        yield pd.DataFrame({"row": batch.row, "doc_id": batch.doc_id, "found": found})


def _confident_patterns(values: DataFrame, path: str) -> DataFrame:
    """``pattern``, ``kind`` and ``confidence``, from rows of ``value``, ``pattern`` and ``kind``
    (null if unknown). Each round is stored, which cuts its lineage. The last one finds the same
    patterns as one before it, so a further round would change nothing."""
    spark = values.sparkSession
    known = values.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    unknown = values.where("kind is null")
    scores, seen = known, set()
    for number in count():
        by_kind = [F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in KINDS]
        best = F.array_max(F.array(*[F.struct(F.coalesce(k, F.lit(0.0)).alias("sum"), F.lit(k).alias("kind")) for k in KINDS]))
        scored = (
            values.select("value", "pattern")
            .distinct()
            .join(scores, "value", "left")
            .groupBy("pattern")
            .agg(F.count_distinct("value").alias("n"), *by_kind)
            .select("pattern", best.alias("best"), "n")
            .select("pattern", "best.kind", (F.col("best.sum") / (F.col("n") + 0.5)).alias("confidence"), "best.sum")
            .where((F.col("sum") >= MIN_VALUES) & (F.col("confidence") >= MIN_CONFIDENCE))
            .drop("sum")
        )
        scored.write.parquet(f"{path}/patterns-{number}")
        patterns = spark.read.parquet(f"{path}/patterns-{number}")
        state = tuple(patterns.agg(F.count("*"), F.bit_xor(F.xxhash64("pattern", "kind"))).first())
        if state in seen:
            return patterns
        seen.add(state)
        learned = (
            unknown.select("value", "pattern")
            .distinct()
            .join(patterns, "pattern")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .select("value", "best.kind", F.col("best.confidence").alias("score"))
        )
        scores = known.unionByName(learned.join(known, "value", "left_anti"))


_SPAN = "array<struct<kind: string, start: int, end: int>>"


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: ``row`` (a hash of id and text), ``doc_id``, ``known`` (the seeds) and
    ``added`` (spans the patterns found), arrays of ``kind``, ``start`` and ``end`` in characters.

    A null text counts as empty. Added spans never overlap seeds. Repeated rows get equal spans.
    Other columns are ignored.
    """
    path = fresh_folder(documents.sparkSession, "personal_data")
    # Ids pass through pandas as text, since it rounds large numbers where one of them is null.
    documents.select(_row_key().alias("row"), F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        _scan,
        "row long, doc_id string, found array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>",
    ).write.parquet(f"{path}/found")
    rows = documents.sparkSession.read.parquet(f"{path}/found").withColumn("doc_id", F.col("doc_id").cast("long"))
    values = rows.select("row", F.explode("found").alias("f")).select(
        "row", "f.kind", "f.start", "f.end", "f.value", F.explode("f.patterns").alias("pattern")
    )
    patterns = _confident_patterns(values.select("value", "pattern", "kind"), path)
    added = (
        values.where("kind is null")
        .drop("kind")
        .join(patterns, "pattern")
        .groupBy("row", "start", "end")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("best.kind").alias("kind"), "start", "end"))).alias("added"))
    )
    known = F.transform(
        F.filter("found", lambda f: f["kind"].isNotNull()),
        lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")),
    )
    return rows.join(added, "row", "left").select(
        "row", "doc_id", known.cast(_SPAN).alias("known"), F.coalesce(F.col("added").cast(_SPAN), F.array().cast(_SPAN)).alias("added")
    )


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series, added: pd.Series) -> pd.Series:
    out = []
    for text, more in zip(texts, added, strict=True):
        spans = known_spans(text or "") + [(s["kind"], s["start"], s["end"]) for s in (more if more is not None else [])]
        parts, at = [], 0
        for kind, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
            if start >= at:
                parts += [text[at:start], f"<{kind.upper()}>"]
            at = max(at, end)
        out.append(text if not spans else "".join([*parts, text[at:]]))
    return pd.Series(out, dtype=object)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents``, each span in ``text`` replaced by its kind, such as
    ``<EMAIL>``. A null text stays null."""
    row, more = unused_names(documents, "row", "added")
    added = find_personal_data(documents).where(F.size("added") > 0).select(F.col("row").alias(row), F.col("added").alias(more))
    joined = documents.withColumn(row, _row_key()).join(added.dropDuplicates([row]), row, "left")
    return joined.select(*[_redacted("text", more).alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])
