"""Release job: publish the synthetic rows that are valid and do not leak real payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletwin.operators.pair import TablePair
from tabletwin.operators.privacy import RELEASED, with_release_verdict
from tabletwin.session import run_concurrently
from tabletwin.sources.folders import checkpoint
from tabletwin.sources.outputs import write_table
from tabletwin.sources.payments import write_payment_csv


def release(pair: TablePair, released_path: str, quarantine_path: str) -> DataFrame:
    """Write released rows as CSV without IDs, quarantine the rest with verdicts, and return all."""
    # Checkpoint so the two writers and the caller don't each recompute the checks and the join.
    verdicts_df = checkpoint(with_release_verdict(pair))
    is_released = F.col("verdict") == RELEASED
    run_concurrently(
        pair.spark,
        lambda: write_payment_csv(
            verdicts_df.filter(is_released).drop("verdict"), released_path
        ),
        lambda: write_table(verdicts_df.filter(~is_released), quarantine_path),
    )
    return verdicts_df
