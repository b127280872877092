"""Column names, the model's feature order and the fixed settings shared by jobs."""

from __future__ import annotations

# The 28 anonymised components, in order.
COMPONENTS = [f"v{i}" for i in range(1, 29)]

# The velocity features computed per card, in the order the model sees them.
VELOCITY_FEATURES = [
    "time_since_prev_tx",
    "tx_count_1h",
    "tx_count_24h",
    "amount_sum_1h",
    "amount_sum_24h",
    "amount_vs_avg_7d",
]

# The model's 35 inputs, in vector order: amount, v1..v28, then the velocity features.
MODEL_FEATURES = ["amount", *COMPONENTS, *VELOCITY_FEATURES]

# Columns of the stored transaction table.
TRANSACTION_COLUMNS = ["id", "ts", "card_id", "amount", *COMPONENTS, "label"]

# Columns of the feature table: four keys, then the 35 model inputs.
FEATURE_TABLE_COLUMNS = ["id", "ts", "card_id", "label", *MODEL_FEATURES]
FEATURE_TABLE_SCHEMA = "id bigint, ts timestamp_ntz, card_id string, label int, " + ", ".join(f"{c} double" for c in MODEL_FEATURES)

# Rolling window widths in seconds.
HOUR = 3600
DAY = 86400
WEEK = 604800

# Gap given to a card's first transaction, and the cap on gaps, in seconds.
FIRST_GAP = 999999.0
GAP_CAP = 999999.0

# Added to the 7-day mean before dividing the amount by it.
RATIO_EPSILON = 0.000001

# Base time that export offsets count from.
EXPORT_BASE_TIME = "2024-01-01 00:00:00"

# Threshold grid: t = 0.01 + 0.01 i for i = 0..98.
GRID_SIZE = 99

# Default unit costs of a false positive and a false negative.
COST_FP = 5.0
COST_FN = 200.0

# Latency histogram bucket bounds in seconds (the last bucket is +Inf).
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0]
LATENCY_BOUND_LABELS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75", "1", "2.5", "5", "7.5", "10", "+Inf"]
