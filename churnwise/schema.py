"""Column layout of the subscriber churn tables.

The training snapshot (`subscribers`) and the daily batches (`incoming_batches`) share
49 feature columns: 31 numeric usage, revenue and tenure measures and 18 categorical
attributes. The lists below are the columns' names in code-point order, the order in
which the profiles and the model matrix list them.
"""

from __future__ import annotations

ID_COLUMN = "customer_id"
TARGET_COLUMN = "churn"
BATCH_COLUMN = "batch_id"

# The 31 numeric features of the subscriber tables, in code-point order.
NUMERIC_FEATURES = [
    "adjqty", "avg6rev", "callwait_Mean", "ccrndmou_Mean", "change_mou", "change_rev",
    "custcare_Mean", "da_Mean", "datovr_Mean", "drop_blk_Mean", "eqpdays", "inonemin_Mean",
    "iwylis_vce_Mean", "months", "mou_Mean", "mou_opkd_Mean", "mou_opkv_Mean", "mou_pead_Mean",
    "mou_peav_Mean", "mou_rvce_Mean", "mouiwylisv_Mean", "mouowylisv_Mean", "ovrmou_Mean",
    "owylis_vce_Mean", "plcd_dat_Mean", "rev_Mean", "roam_Mean", "threeway_Mean", "totmrc_Mean",
    "totrev", "unan_vce_Mean",
]

# The 18 categorical features of the subscriber tables, in code-point order.
CATEGORICAL_FEATURES = [
    "actvsubs", "adults", "area", "asl_flag", "crclscod", "creditcd", "dualband", "ethnic",
    "hnd_price", "hnd_webcap", "income", "lor", "marital", "models", "new_cell",
    "prizm_social_one", "refurb_new", "uniqsubs",
]

FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Columns of the training snapshot, in stored order.
SUBSCRIBER_COLUMNS = [ID_COLUMN] + FEATURES + [TARGET_COLUMN]

# The feature list the model uses at full size: crclscod has more than 50 codes and is
# high-cardinality there.
MODEL_FEATURES = [f for f in FEATURES if f != "crclscod"]

# Stored types of the subscriber columns, as Spark prints them.
LONG_COLUMNS = ["customer_id", "adjqty", "months", "actvsubs", "uniqsubs", "churn"]
STRING_COLUMNS = [
    "area", "asl_flag", "crclscod", "creditcd", "dualband", "ethnic", "hnd_webcap", "marital",
    "new_cell", "prizm_social_one", "refurb_new",
]


def stored_type(column: str) -> str:
    if column in LONG_COLUMNS:
        return "bigint"
    if column in STRING_COLUMNS:
        return "string"
    return "double"
