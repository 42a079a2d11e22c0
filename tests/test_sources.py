import pytest
from pyspark.sql import functions as F

from buildscope.sources.tables import SchemaMismatch, read_evolving, read_table, \
    read_tables_summary


def test_counts_every_table(spark, sf001):
    got = {r.table_name: r.row_count for r in read_tables_summary(spark, sf001).collect()}
    assert got["runs"] == spark.read.parquet(f"{sf001}/runs.parquet").count()
    assert set(got) == {"users", "github_integrations", "github_repositories", "pipelines",
                        "runs", "steps", "logs"}


def test_refuses_missing_or_retyped_columns(spark, sf001, tmp_path):
    p = spark.read.parquet(f"{sf001}/pipelines.parquet")
    p.drop("branch").write.parquet(str(tmp_path / "a" / "pipelines.parquet"))
    p.withColumn("id", F.col("id").cast("int")).write.parquet(
        str(tmp_path / "b" / "pipelines.parquet"))
    p.withColumn("extra", F.lit(1)).write.parquet(str(tmp_path / "c" / "pipelines.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path / "a"), "pipelines")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path / "b"), "pipelines")
    assert read_table(spark, str(tmp_path / "c"), "pipelines").columns == p.columns


def test_one_unfit_file_among_many_is_refused(spark, sf001, tmp_path):
    p = spark.read.parquet(f"{sf001}/pipelines.parquet")
    folder = str(tmp_path / "pipelines.parquet")
    p.repartition(3).write.parquet(folder)
    assert read_table(spark, str(tmp_path), "pipelines").count() == p.count()
    p.limit(3).drop("branch").coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match="branch"):
        read_table(spark, str(tmp_path), "pipelines")


def test_partitioned_tables_are_checked_with_their_folders(spark, sf001, tmp_path):
    p = spark.read.parquet(f"{sf001}/pipelines.parquet").withColumn("branch", F.lit("a b=c%d"))
    p.write.partitionBy("branch").parquet(str(tmp_path / "pipelines.parquet"))
    p.write.mode("append").partitionBy("branch").parquet(str(tmp_path / "pipelines.parquet"))
    assert read_table(spark, str(tmp_path), "pipelines").where("branch = 'a b=c%d'").count() == 2 * p.count()


def test_evolve_old_layout(spark, sf001, tmp_path):
    p = spark.read.parquet(f"{sf001}/pipelines.parquet")
    p.filter("id < 100").drop("user_id").write.parquet(str(tmp_path / "old"))
    p.filter("id >= 100").write.parquet(str(tmp_path / "new"))
    got = read_evolving(spark, [str(tmp_path / "old"), str(tmp_path / "new")])
    assert got.columns == p.columns and got.count() == p.count()
    assert got.filter("id < 100 and user_id is not null").count() == 0
    both = got.join(p.select("id", F.col("user_id").alias("u")), "id")
    assert both.filter("id >= 100 and not (user_id <=> u)").count() == 0
    got.write.parquet(str(tmp_path / "again"))
    again = read_evolving(spark, [str(tmp_path / "again")])
    assert sorted(again.collect()) == sorted(got.collect())


def test_evolve_frames(spark, sf001):
    from buildscope.sources.tables import evolve_pipelines
    p = spark.read.parquet(f"{sf001}/pipelines.parquet")
    old = p.drop("user_id")
    got = evolve_pipelines(old, p.limit(3))
    assert got.columns == p.columns
    assert got.count() == p.count() + 3
    assert got.filter("user_id is not null").count() == p.limit(3).filter("user_id is not null").count()
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert sorted(evolve_pipelines(got).collect(), key=key) == sorted(got.collect(), key=key)
