"""Splitting of database reads across tasks, and bundle copies keeping their source."""


def test_jdbc_partition_plan():
    from clinicflow.sources.jdbc import partition_plan

    assert partition_plan(None, None, 0) is None
    assert partition_plan(1, 500, 500) is None
    assert partition_plan(1, 10_000_000, 5_000_000, rows_per_partition=1_000_000) == (1, 10_000_001, 5)
    assert partition_plan(1, 3, 5_000_000, rows_per_partition=1_000_000) == (1, 4, 3)
    assert partition_plan(0, 10**12, 10**10, rows_per_partition=1_000_000, max_partitions=4096) == (0, 10**12 + 1, 4096)


def test_bundle_copy_keeps_its_source(spark, tmp_path):
    from clinicflow.sources.jdbc import JdbcTables

    t = JdbcTables(spark, "jdbc:none", events_root=str(tmp_path))
    other = t.with_table("mov", spark.range(1).toDF("mov_codigo"))
    assert isinstance(other, JdbcTables) and other.url == "jdbc:none" and "mov" not in t._cache
