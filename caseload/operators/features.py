"""Feature preparation for the case models.

Codes, scalers and class weights are small fitted tables (one row per distinct value, one row
of statistics, one row per class) that are joined or inlined back into the case rows, so the
case rows themselves never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseload.functions.predicates import is_distributed, is_eligible
from caseload.operators.lookup import broadcast_if_small
from caseload.session import checkpoint_root

# Columns coded for the models, with the code column each gets.
CODE_COLUMNS = {
    "Camp": "Camp_enc",
    "Vulnerability_Category": "Vuln_enc",
    "Aid_Type": "Aid_enc",
    "Cycle": "Cycle_enc",
}

# Delay model features, in order.
DELAY_FEATURES = ["Vulnerability_Score", "Family_Size", "Camp_enc", "Vuln_enc", "Aid_enc", "Cycle_enc"]
# Columns that must be present for a case to enter the delay model.
DELAY_REQUIRED = ["Vulnerability_Score", "Family_Size", "Camp", "Vulnerability_Category", "Aid_Type", "Cycle"]


def code_tables(df: DataFrame, columns: Sequence[str], fit_filters: Mapping[str, Column] | None = None) -> DataFrame:
    """(Column, Value, Code) for every distinct non-NULL value of each column.

    A code is the 0-based place of the value among the column's sorted distinct values
    (binary order, which is Unicode code-point order). ``fit_filters`` restricts the rows a
    column's codes are fitted on. All columns are reduced in one pass. The distinct values are dealt
    to tasks by ranges; a code is the value's place in its range plus the values of earlier ranges,
    so no task sorts a whole column.
    """
    fit_filters = fit_filters or {}
    entries = [
        F.when(fit_filters.get(c, F.lit(True)) & F.col(c).isNotNull(), F.struct(F.lit(c).alias("Column"), F.col(c).alias("Value")))
        for c in columns
    ]
    distinct = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.Column", "e.Value")
        .distinct()
    )
    checkpoint_root(df.sparkSession)
    # Stored, because a range computed again may begin elsewhere.
    ranges = distinct.repartitionByRange("Column", "Value").withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("Column").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("Column", "_range").count()
    offsets = offsets.select("Column", "_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("Column", "_range").orderBy("Value")) - 1
    # One row per range and column.
    placed = ranges.withColumn("_place", place).join(F.broadcast(offsets), ["Column", "_range"])
    return placed.select("Column", "Value", (F.col("_before") + F.col("_place")).cast("int").alias("Code"))


def label_encode(
    df: DataFrame,
    columns: Mapping[str, str] = CODE_COLUMNS,
    fit_filters: Mapping[str, Column] | None = None,
    apply_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Adds an integer code column per coded column (NULL value → NULL code).

    ``apply_filters`` gives, per column, the rows that receive a code (others get NULL).
    """
    # The code table is small and feeds one join per column, so it is computed once.
    tables = broadcast_if_small(code_tables(df, list(columns), fit_filters).persist(StorageLevel.MEMORY_AND_DISK))
    apply_filters = apply_filters or {}
    out = df
    for column, code_name in columns.items():
        t = tables.where(F.col("Column") == column).select(
            F.col("Value").alias(f"_v_{code_name}"), F.col("Code").alias(f"_c_{code_name}")
        )
        out = out.join(t, out[column] == t[f"_v_{code_name}"], "left")
        code = F.col(f"_c_{code_name}")
        if column in apply_filters:
            code = F.when(apply_filters[column], code)
        out = out.withColumn(code_name, code).drop(f"_v_{code_name}", f"_c_{code_name}")
    return out


def case_codes(cases: DataFrame) -> DataFrame:
    """The four case codes; Cycle is coded over eligible cases only and NULL for the others."""
    return label_encode(
        cases,
        fit_filters={"Cycle": is_eligible()},
        apply_filters={"Cycle": is_eligible()},
    )


def standardize(df: DataFrame, columns: Sequence[str] | Mapping[str, str], suffix: str = "_z") -> DataFrame:
    """Adds (x − mean) / population standard deviation per column, over its non-NULL values.

    A constant column standardizes to 0; NULL stays NULL. The statistics are one aggregate
    row, inlined as literals.
    """
    names = dict(columns) if isinstance(columns, Mapping) else {c: c + suffix for c in columns}
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(names)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(names)],
    ).first()
    out = {}
    for i, (c, z) in enumerate(names.items()):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        x = F.col(c).cast("double")
        if m is None:
            out[z] = F.lit(None).cast("double")
        elif not s:
            out[z] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[z] = (x - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


def status_flag_columns(df: DataFrame) -> DataFrame:
    """0/1 Eligible_flag and Distributed_flag (exact matches; NULL gives 0)."""
    return df.withColumns(
        {"Eligible_flag": is_eligible().cast("int"), "Distributed_flag": is_distributed().cast("int")}
    )


def delay_training_set(cases: DataFrame) -> DataFrame:
    """Eligible cases with every model input present, labelled Delay_Risk = 1 when Delayed.

    Codes are fitted over all cases (Cycle over eligible cases), before rows are dropped.
    """
    coded = case_codes(cases)
    complete = F.lit(True)
    for c in DELAY_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return coded.where(is_eligible() & complete).select(
        "Case_ID",
        F.col("Vulnerability_Score").cast("double").alias("Vulnerability_Score"),
        "Family_Size",
        "Camp_enc",
        "Vuln_enc",
        "Aid_enc",
        "Cycle_enc",
        F.coalesce(F.col("Distribution_Status") == "Delayed", F.lit(False)).cast("int").alias("Delay_Risk"),
    )


def split_column(key: Column, test_size: float = 0.25, seed: int = 42) -> Column:
    """'test' when the first 32 bits of md5("<seed>:<key>") fall below test_size·2³², else 'train'.

    The split depends only on the seed and the key: it is the same across runs, partitionings
    and row orders, and unchanged when other rows are added.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.when(bits < int(test_size * 2**32), "test").otherwise("train")


def train_test_split(df: DataFrame, test_size: float = 0.25, seed: int = 42, key: str = "Case_ID") -> DataFrame:
    """Adds a repeatable, unstratified ``Split`` column ('train' or 'test')."""
    return df.withColumn("Split", split_column(F.col(key), test_size, seed))


def balanced_weights(train: DataFrame, label: str = "Delay_Risk", weight: str = "Weight") -> DataFrame:
    """Adds weight = N / (classes · N_class), so every class weighs N / classes in total.

    With a single class every weight is 1. The class counts are one row per class.
    """
    everything = Window.partitionBy()
    table = (
        train.groupBy(label)
        .agg(F.count(F.lit(1)).alias("_nc"))
        .withColumns({"_n": F.sum("_nc").over(everything), "_k": F.count(F.lit(1)).over(everything)})
    ).select(
        label,
        F.when(F.col("_k") <= 1, F.lit(1.0))
        .otherwise(F.col("_n").cast("double") / (F.col("_k") * F.col("_nc")))
        .alias(weight),
    )
    return train.join(F.broadcast(table), label, "left")
