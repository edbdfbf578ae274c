"""Load a saved copula or adversarial generator."""

from pyspark.sql import SparkSession

from tabletwin.models.adversarial import AdversarialGenerator
from tabletwin.models.generator import CopulaGenerator
from tabletwin.models.sampling import SETTINGS, Generator
from tabletwin.sources.folders import is_complete


def load_generator(spark: SparkSession, path: str) -> Generator:
    """Load a generator written by `Generator.save`. The training data is not required."""
    if not is_complete(spark, path):
        raise FileNotFoundError(f"There is no completely saved generator at {path}")
    is_copula = SETTINGS in spark.read.parquet(path).columns
    return (CopulaGenerator if is_copula else AdversarialGenerator).load(spark, path)
