"""Default business settings. Every function that uses one also accepts it as a parameter."""

SEED = 42

# Data quality thresholds.
IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3.0
CORRELATION_THRESHOLD = 0.7
MISSING_WARNING_PCT = 50.0
RARE_CLASS_SHARE = 0.001

# Number of most frequent categories to keep per column when binning, and the label for all others.
TOP_CATEGORY_COUNTS = {
    "product_category": 5,
    "channel_id": 3,
    "provider_id": 10,
    "pricing_strategy": 4,
}
OTHER_CATEGORY = "Other"

TRAILING_WINDOW_DAYS = (30, 60, 90)

# Segmentation, training and scoring.
N_SEGMENTS = 3
N_RESTARTS = 10
TEST_SHARE = 0.2
N_FOLDS = 5
RISK_THRESHOLD = 0.5

# Alert when the Kolmogorov-Smirnov distance between a day's requests and the labelled cases exceeds this value.
DRIFT_THRESHOLD = 0.2
