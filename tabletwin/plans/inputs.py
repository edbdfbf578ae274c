"""Readers for the real and synthetic table pairs in a data directory."""

from pyspark.sql import SparkSession

from tabletwin.layout import LABEL
from tabletwin.operators.pair import TablePair
from tabletwin.operators.profile import BOOLEAN, CATEGORICAL, DATETIME, NUMERICAL
from tabletwin.sources.tables import read_table

# Semantic types of the columns shared by both authorisation tables, excluding the ID.
AUTHORISATION_TYPES = {
    "auth_ts": DATETIME,
    "amount": NUMERICAL,
    "credit_limit": NUMERICAL,
    "installments": CATEGORICAL,
    "merchant_name": CATEGORICAL,
    "merchant_category": CATEGORICAL,
    "entry_mode": CATEGORICAL,
    "is_online": BOOLEAN,
    LABEL: CATEGORICAL,
}


def payments(spark: SparkSession, data_dir: str) -> TablePair:
    """Read the real payments and the synthetic payments from all synthesis runs."""
    return TablePair(
        *(read_table(spark, data_dir, name) for name in ("real_txns", "synth_txns"))
    )


def read_authorisations(spark: SparkSession, data_dir: str) -> TablePair:
    """Read the real and synthetic card authorisations, which have mixed column types."""
    return TablePair(
        *(read_table(spark, data_dir, name) for name in ("real_auths", "synth_auths"))
    )
