"""Model jobs: feature tables, anomaly scores, household segments, delay risk, and the full
pattern-detection run that exports one enriched row per case.

The feature-table jobs are exact and have ``*_SQL`` statements; model outputs are checked by
their properties instead.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseload.operators import anomaly, features, models, risk, segments
from caseload.plans.common import CURRENT_CASES_CTE, cases_from
from caseload.session import checkpoint_root, fresh_folder, workspace
from caseload.sources.tables import overwrite, write_csv, write_version

_W = f"WITH {CURRENT_CASES_CTE}"
_CODE_COLUMNS = ["Camp", "Vulnerability_Category", "Aid_Type", "Cycle", "Eligibility_Status"]


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes for camp, category, aid type and (over eligible cases) cycle."""
    cases = cases_from(spark, data_dir, _CODE_COLUMNS)
    # Stored, because the cases are read once for the values to code and again to get their codes.
    path = f"{fresh_folder(spark, 'label_encode')}/cases"
    cases.write.parquet(path)
    cases = spark.read.parquet(path)
    return features.case_codes(cases).select("Case_ID", "Camp_enc", "Vuln_enc", "Aid_enc", "Cycle_enc")


def _code_sql(column: str, where: str = "true") -> str:
    return (
        f"(SELECT {column} AS v, CAST(row_number() OVER (ORDER BY {column}) - 1 AS INT) AS code "
        f"FROM (SELECT DISTINCT {column} FROM cases WHERE {column} IS NOT NULL AND {where}))"
    )


LABEL_ENCODE_SQL = f"""{_W}
SELECT c.Case_ID, a.code AS Camp_enc, b.code AS Vuln_enc, d.code AS Aid_enc,
       CASE WHEN c.Eligibility_Status = 'Eligible' THEN e.code END AS Cycle_enc
FROM cases c
LEFT JOIN {_code_sql("Camp")} a ON c.Camp = a.v
LEFT JOIN {_code_sql("Vulnerability_Category")} b ON c.Vulnerability_Category = b.v
LEFT JOIN {_code_sql("Aid_Type")} d ON c.Aid_Type = d.v
LEFT JOIN {_code_sql("Cycle", "Eligibility_Status = 'Eligible'")} e ON c.Cycle = e.v"""


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and family size standardized to zero mean and unit population deviation."""
    cases = cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size"])
    return features.standardize(cases, {"Vulnerability_Score": "Score_z", "Family_Size": "Size_z"}).select(
        "Case_ID", "Score_z", "Size_z"
    )


STANDARDIZE_SQL = f"""{_W}
SELECT Case_ID,
       CASE WHEN stddev_pop(CAST(Vulnerability_Score AS DOUBLE)) OVER () = 0 THEN
              CASE WHEN Vulnerability_Score IS NOT NULL THEN 0.0 END
            ELSE (CAST(Vulnerability_Score AS DOUBLE) - avg(CAST(Vulnerability_Score AS DOUBLE)) OVER ())
                 / stddev_pop(CAST(Vulnerability_Score AS DOUBLE)) OVER () END AS Score_z,
       CASE WHEN stddev_pop(CAST(Family_Size AS DOUBLE)) OVER () = 0 THEN
              CASE WHEN Family_Size IS NOT NULL THEN 0.0 END
            ELSE (CAST(Family_Size AS DOUBLE) - avg(CAST(Family_Size AS DOUBLE)) OVER ())
                 / stddev_pop(CAST(Family_Size AS DOUBLE)) OVER () END AS Size_z
FROM cases"""

_DELAY_COLUMNS = [
    "Camp", "Family_Size", "Vulnerability_Category", "Vulnerability_Score", "Aid_Type",
    "Eligibility_Status", "Distribution_Status", "Cycle",
]


def _training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.delay_training_set(cases_from(spark, data_dir, _DELAY_COLUMNS))


def delay_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled delay-model features of the eligible cases with every input present."""
    return _training_set(spark, data_dir)


DELAY_TRAINING_SET_SQL = f"""{_W}
SELECT c.Case_ID, CAST(c.Vulnerability_Score AS DOUBLE) AS Vulnerability_Score, c.Family_Size,
       a.code AS Camp_enc, b.code AS Vuln_enc, d.code AS Aid_enc, e.code AS Cycle_enc,
       CAST(coalesce(c.Distribution_Status = 'Delayed', false) AS INT) AS Delay_Risk
FROM cases c
LEFT JOIN {_code_sql("Camp")} a ON c.Camp = a.v
LEFT JOIN {_code_sql("Vulnerability_Category")} b ON c.Vulnerability_Category = b.v
LEFT JOIN {_code_sql("Aid_Type")} d ON c.Aid_Type = d.v
LEFT JOIN {_code_sql("Cycle", "Eligibility_Status = 'Eligible'")} e ON c.Cycle = e.v
WHERE c.Eligibility_Status = 'Eligible' AND c.Vulnerability_Score IS NOT NULL AND c.Family_Size IS NOT NULL
  AND c.Camp IS NOT NULL AND c.Vulnerability_Category IS NOT NULL AND c.Aid_Type IS NOT NULL
  AND c.Cycle IS NOT NULL"""


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.train_test_split(_training_set(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 75/25 split of the delay training rows by a seeded hash of Case_ID."""
    return _split(spark, data_dir).select("Case_ID", "Delay_Risk", "Split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balancing weights of the training-split rows."""
    train = _split(spark, data_dir).where(F.col("Split") == "train").select("Case_ID", "Delay_Risk")
    return features.balanced_weights(train).select("Case_ID", "Delay_Risk", "Weight")


# ---------------------------------------------------------------- models

def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly score of every case with score, size, camp and category."""
    return models.anomaly_scores(cases_from(spark, data_dir))


def cluster_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four household segments by K-Means on standardized need, size and status flags."""
    return models.cluster_cases(
        cases_from(spark, data_dir, ["Vulnerability_Score", "Family_Size", "Eligibility_Status", "Distribution_Status"])
    )


def _fitted(spark: SparkSession, data_dir: str):
    checkpoint_root(spark)
    split = _split(spark, data_dir).checkpoint(eager=True)
    return split, models.fit_delay_model(split)


def predict_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay predictions of the test split by a class-balanced 100-tree random forest."""
    split, model = _fitted(spark, data_dir)
    return models.predict_delay(split, model)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six delay-model features ranked by impurity importance."""
    _, model = _fitted(spark, data_dir)
    return spark.createDataFrame(models.feature_importances(model), "Feature string, Importance double")


def delay_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay probability of every training row, train and test."""
    split, model = _fitted(spark, data_dir)
    return models.delay_probabilities(model, split).select("Case_ID", "Split", "Delay_Risk", "Delay_Probability")


def evaluate_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of the fitted delay model on the test split, written beside
    the dashboard's other model tables."""
    split, model = _fitted(spark, data_dir)
    path = os.path.join(workspace(spark, "dashboards", data_dir), "delay_model_report")
    # One partition: the report has three rows.
    overwrite(risk.classification_report(models.predict_delay(split, model)).coalesce(1), path)
    return spark.read.parquet(path)


def pending_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each eligible household still awaiting its delivery gets it late."""
    checkpoint_root(spark)
    return models.pending_delay_forecast(cases_from(spark, data_dir))


# ---------------------------------------------------------------- the full run

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("Case_ID", T.StringType()),
        T.StructField("Camp", T.StringType()),
        T.StructField("Family_Size", T.IntegerType()),
        T.StructField("Vulnerability_Category", T.StringType()),
        T.StructField("Vulnerability_Score", T.DecimalType(5, 1)),
        T.StructField("Aid_Type", T.StringType()),
        T.StructField("Eligibility_Status", T.StringType()),
        T.StructField("Distribution_Status", T.StringType()),
        T.StructField("Cycle", T.StringType()),
        T.StructField("Anomaly_Flag", T.StringType()),
        T.StructField("Cluster_Label", T.StringType()),
        T.StructField("Delay_Probability", T.DoubleType()),
        T.StructField("Delay_Risk_Level", T.StringType()),
    ]
)


def detect_patterns(
    cases: DataFrame,
    seed: int = 42,
    contamination: float = 0.07,
) -> tuple[DataFrame, DataFrame]:
    """Flags unusual cases, segments households and scores delay risk.

    Returns (enriched cases, skipped cases). Cases missing score, size, camp, category, aid type
    or cycle are skipped. Each model is fitted once.
    """
    spark = cases.sparkSession
    checkpoint_root(spark)
    required = F.lit(True)
    for c in features.DELAY_REQUIRED:
        required = required & F.col(c).isNotNull()
    cases = cases.persist(StorageLevel.MEMORY_AND_DISK)
    kept = cases.where(required)
    skipped = cases.where(~required).select("Case_ID")

    scores, clusters, split, model = models.fit_case_models(kept, seed=seed)
    flagged = anomaly.flag_anomalies(kept.join(scores, "Case_ID", "left"), contamination)
    clustered = flagged.join(clusters, "Case_ID", "left")
    labels = segments.label_clusters(segments.cluster_profiles(clustered))
    labelled = segments.attach_cluster_labels(clustered, labels)

    probs = models.delay_probabilities(model, split).select("Case_ID", "Delay_Probability")
    scored = risk.risk_levels(probs)
    enriched = risk.enrich_cases(labelled, scored)
    return enriched, skipped


def ml_pattern_detection_into(spark: SparkSession, cases: DataFrame, out_dir: str) -> DataFrame:
    """Runs ``detect_patterns`` and stores the enriched table, the same as CSV for other tools (header,
    NULL as an empty field, replacing earlier output) and the skipped case IDs; returns the stored
    table."""
    enriched, skipped = detect_patterns(cases)
    table = write_version(enriched, os.path.join(out_dir, "enriched_cases_stored"))
    stored = spark.read.schema(ENRICHED_SCHEMA).parquet(table)
    write_csv(stored, os.path.join(out_dir, "enriched_cases"))
    overwrite(skipped, os.path.join(out_dir, "skipped_cases"))
    cases.unpersist()
    return stored


def ml_pattern_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly flags, labelled segments and delay risk for every case, exported as CSV."""
    out = workspace(spark, "pattern_detection", data_dir)
    return ml_pattern_detection_into(spark, cases_from(spark, data_dir), out)


__all__ = [
    "anomaly_scores",
    "balanced_weights",
    "cluster_cases",
    "delay_probabilities",
    "delay_training_set",
    "detect_patterns",
    "evaluate_delay_model",
    "feature_importances",
    "label_encode",
    "ml_pattern_detection",
    "pending_delay_forecast",
    "predict_delay",
    "standardize",
    "train_test_split",
]
