"""Fixed study settings. Changing any of them invalidates previously recorded data fingerprints."""

from fractions import Fraction

# Every model is trained once per seed; single-seed reports use the first.
SEEDS = (42, 43, 44)
MAIN_SEED = SEEDS[0]

# A 70/15/15 split stratified by rent decile, then 5-fold cross-validation on the training rows.
RENT_BINS = 10
TEST_SHARE = Fraction(15, 100)
VAL_SHARE_OF_REST = Fraction(1765, 10000)
FOLDS = 5

# Maximum rent in rupees per square foot. Higher values are treated as typos or sale prices.
MAX_RATE = 500

# Tukey fence widths, in interquartile ranges.
OUTLIER_IQR_MULTIPLIER = 3.0
SIZE_CLIP_IQR_MULTIPLIER = 1.5

# Minimum listings for a category level to get its own feature, and for a locality its own median.
MIN_LEVEL_ROWS = 10
MIN_LOCALITY_ROWS = 3

CATEGORY_FIELDS = (
    "city",
    "furnishing_status",
    "area_type",
    "tenant_preferred",
    "point_of_contact",
)
NUMBER_FIELDS = ("bhk", "size_sqft", "bathroom")

# Metric columns of a results table.
SCORES = (
    "train_rmse",
    "cv_rmse",
    "val_rmse",
    "test_rmse",
    "test_r2",
    "test_mae",
    "test_mdape",
)

# Baseline model for all comparisons: the locality's median rate multiplied by the home's size.
RULE_KEY = "baseline_locality_size"
