import os

import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture
def docs(spark):
    """Make a table of documents from rows (doc_id, text), dealt over a few partitions."""
    return lambda rows: spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
