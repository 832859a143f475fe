import pytest

from tillroll.llm.core import stages


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the size limits so that small tables are split into many shards, tiles, union-find tasks and Arrow batches."""
    configure(stages.SHARD_KEYS.key, 500)
    configure(stages.BLOCK_BYTES.key, 600)
    configure(stages.UNION_FIND_EDGES.key, 150)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
