"""Models for imputing missing values, each fitted on sums and counts aggregated in Spark."""

HOLD_OUT_ONE_IN = 5


def held_out(row_id: str) -> str:
    """Return a SQL predicate that deterministically selects the holdout rows for testing."""
    return f"pmod(xxhash64({row_id}), {HOLD_OUT_ONE_IN}) = 0"
