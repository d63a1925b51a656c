import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture
def documents(spark):
    """Builds a document table over several partitions from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(rows, DOCUMENTS).repartition(3)
