import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def docs_of(spark: SparkSession):
    """Makes a documents table, in three partitions, from ``(doc_id, text)`` rows."""

    def make(rows):
        full = [(i, t, None if i == 3 else "en", "src", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)

    return make


@pytest.fixture(scope="session", autouse=True)
def importable_by_workers(spark: SparkSession):
    """Python workers find the package as the tests do."""
    from pathlib import Path

    import diaryfuse

    spark.sparkContext.environment["PYTHONPATH"] = str(Path(diaryfuse.__file__).parents[1])
