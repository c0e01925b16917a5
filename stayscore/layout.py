"""Constants shared across jobs: customer table columns, split names and storage prefixes."""

NUMERIC = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
CATEGORICAL = (
    "contract",
    "payment_method",
    "internet_service",
    "online_security",
    "tech_support",
    "online_backup",
    "plan_name",
    "town",
    "signup_channel",
    "device_type",
    "phone_lines",
    "tv_package",
    "paperless",
    "household",
    "loyalty_tier",
)
TARGET = "churn"
IDENTIFIER = "customer_id"
FEATURE_COLUMNS = (*NUMERIC, *CATEGORICAL)
DATA_COLUMNS = (*FEATURE_COLUMNS, TARGET)

SPLITS = ("train", "val", "test")
DEFAULT_THRESHOLD = 0.5

PROCESSED_PREFIX = "data/processed/"
PREPROCESS_PREFIX = "artifacts/preprocess/"
EVALUATION_PREFIX = "artifacts/evaluation/"
BATCH_PREFIX = "artifacts/batch/"


def encoded_column_names(width: int) -> list[str]:
    """Return the column names (f0, f1, ...) for an encoded feature matrix of the given width."""
    return [f"f{i}" for i in range(width)]
