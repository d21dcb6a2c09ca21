"""Column roles of the passenger manifests and the constants of the standard workflow."""

from __future__ import annotations

# Key, label and timestamp columns of a manifest.
KEY = "PassengerId"
LABEL = "Transported"
RECORDED_AT = "recorded_at"

# Amenity spend columns: missing becomes 0, then ln(1 + x).
SPEND = ["RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck"]

# Categorical columns in encoding order (this order fixes the one-hot layout).
CATEGORICAL = ["HomePlanet", "CryoSleep", "Destination", "VIP"]
BOOLEAN_CATEGORICAL = ["CryoSleep", "VIP"]

# Numeric feature columns in encoding order.
NUMERIC = SPEND + ["AgeGroup"]

# The ten cleaned feature columns.
FEATURES = NUMERIC + CATEGORICAL

# Columns that are carried but never used as features.
UNUSED = ["Name", "Cabin"]

# Right-closed age bins: (-1, 12] -> 0, (12, 25] -> 1, (25, 60] -> 2, (60, inf) -> 3.
AGE_EDGES = [-1.0, 12.0, 25.0, 60.0, float("inf")]
AGE_LABELS = [0, 1, 2, 3]

# Stored columns of a labelled manifest, in storage order.
MANIFEST_COLUMNS = [
    "PassengerId", "HomePlanet", "CryoSleep", "Cabin", "Destination", "Age", "VIP",
    "RoomService", "FoodCourt", "ShoppingMall", "Spa", "VRDeck", "Name", "Transported",
    "recorded_at",
]
BLIND_COLUMNS = [c for c in MANIFEST_COLUMNS if c != LABEL]

DOUBLE_COLUMNS = ["Age"] + SPEND
BOOLEAN_COLUMNS = ["CryoSleep", "VIP", "Transported"]

# Source labels of the two manifests in combined tables.
LABELLED = "labelled"
UNLABELLED = "unlabelled"

# Standard search spaces: (C low, C high, gamma low, gamma high, seed).
GLOBAL_SPACE = (0.1, 100.0, 0.001, 1.0, 42)
LOCAL_SPACE = (20.0, 200.0, 0.005, 0.08, 2026)

# Split and fold defaults.
VALIDATION_FRACTION = 0.2
SPLIT_SEED = 42
N_FOLDS = 5
N_TRIALS = 20
N_LANDMARKS = 256
