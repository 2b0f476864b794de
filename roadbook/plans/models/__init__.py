"""Forecasting, scoring and clustering models."""

from datetime import UTC, datetime

# By default, models are trained on data before this timestamp and applied to data from then on.
DEFAULT_CUTOFF = datetime(2024, 5, 27, tzinfo=UTC)
