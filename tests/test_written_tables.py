"""Tables written by shard: empty results, and runs that act on stored marks."""

from folioflow.operators.delivery import FolderTransport
from folioflow.session import new_work_dir, write_by_shard


def test_empty_table_reads_back(spark):
    df = spark.createDataFrame([], "item_id long, shard_id int")
    got = write_by_shard(df, new_work_dir(spark, "empty"))
    assert got.count() == 0 and got.columns == df.columns
