"""Reduce the partition count, since these tests use small corpora."""

import pytest

from tests.support import settings


@pytest.fixture(scope="module")
def spark(spark):
    conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.leafNodeDefaultParallelism": 2,
    }
    with settings(spark, conf):
        yield spark
