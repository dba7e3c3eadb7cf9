"""Declared schemas and the controlled vocabularies of the case register.

Every reader in the library uses these schemas explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten columns of the case table, in their declared order.
CASE_COLUMNS = [
    "Case_ID",
    "Camp",
    "Family_Size",
    "Vulnerability_Category",
    "Vulnerability_Score",
    "Aid_Type",
    "Eligibility_Status",
    "Distribution_Status",
    "Registration_Date",
    "Cycle",
]

# The case table's declared types (a key, nine NOT NULL columns).
CASE_SCHEMA = T.StructType(
    [
        T.StructField("Case_ID", T.StringType()),
        T.StructField("Camp", T.StringType()),
        T.StructField("Family_Size", T.IntegerType()),
        T.StructField("Vulnerability_Category", T.StringType()),
        T.StructField("Vulnerability_Score", T.DecimalType(5, 1)),
        T.StructField("Aid_Type", T.StringType()),
        T.StructField("Eligibility_Status", T.StringType()),
        T.StructField("Distribution_Status", T.StringType()),
        T.StructField("Registration_Date", T.DateType()),
        T.StructField("Cycle", T.StringType()),
    ]
)

# The register as field offices export it: every case column plus the entry time of the version.
CASE_REGISTER_SCHEMA = T.StructType(
    CASE_SCHEMA.fields + [T.StructField("Entered_At", T.TimestampType())]
)

CAMP_SITES_SCHEMA = T.StructType(
    [
        T.StructField("Site_ID", T.LongType()),
        T.StructField("Camp", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("Opened_On", T.DateType()),
        T.StructField("Planned_Households", T.IntegerType()),
    ]
)

STATUS_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("Update_ID", T.LongType()),
        T.StructField("Case_ID", T.StringType()),
        T.StructField("New_Status", T.StringType()),
        T.StructField("Updated_At", T.TimestampType()),
        T.StructField("Received_At", T.TimestampType()),
        T.StructField("Reported_By", T.StringType()),
        T.StructField("Comment", T.StringType()),
    ]
)

DELIVERIES_SCHEMA = T.StructType(
    [
        T.StructField("Delivery_ID", T.LongType()),
        T.StructField("Case_ID", T.StringType()),
        T.StructField("Aid_Type", T.StringType()),
        T.StructField("Delivered_On", T.DateType()),
        T.StructField("Recorded_At", T.TimestampType()),
    ]
)

# Maximum text lengths declared for the case table (characters).
MAX_LENGTHS = {
    "Case_ID": 10,
    "Camp": 50,
    "Vulnerability_Category": 30,
    "Aid_Type": 30,
    "Eligibility_Status": 20,
    "Distribution_Status": 25,
    "Cycle": 10,
}

# Controlled vocabularies of the case table, in their documented order.
VULNERABILITY_CATEGORIES = [
    "Child-headed HH",
    "Female-headed HH",
    "PWD Member",
    "Elderly Head",
    "Standard",
]
AID_TYPES = ["Food Basket", "NFI Kit", "Cash Transfer", "Medical Kit", "Shelter Kit"]
ELIGIBILITY_STATUSES = ["Eligible", "Pending Review", "Not Eligible"]
DISTRIBUTION_STATUSES = [
    "Distributed",
    "Pending Distribution",
    "Delayed",
    "On Hold",
    "Not Applicable",
]
CYCLES = ["Cycle 1", "Cycle 2", "Cycle 3", "Cycle 4"]

# Valid numeric ranges (inclusive).
FAMILY_SIZE_RANGE = (1, 12)
SCORE_RANGE = (0.0, 100.0)

# Vocabulary per text column; Camp's vocabulary is the camp_sites table.
VOCABULARIES = {
    "Vulnerability_Category": VULNERABILITY_CATEGORIES,
    "Aid_Type": AID_TYPES,
    "Eligibility_Status": ELIGIBILITY_STATUSES,
    "Distribution_Status": DISTRIBUTION_STATUSES,
    "Cycle": CYCLES,
}
