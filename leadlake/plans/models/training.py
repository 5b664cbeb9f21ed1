"""Time-based train/test split and feature encoding shared by the supervised models."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.ml.feature import FeatureHasher

# Models are trained on submissions before this cutoff and score the rest.
TRAIN_UNTIL = datetime(2025, 7, 1, tzinfo=timezone.utc)

NUM_HASHED_FEATURES = 2**13


def build_feature_hasher(columns: Sequence[str]) -> FeatureHasher:
    """Build a hashing one-hot encoder, which needs no vocabulary and handles unseen values."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
