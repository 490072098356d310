"""Row keys that join results of one scan to another."""

from __future__ import annotations

from pyspark.sql import functions as F

from fuellake.llm.common import ROW, with_row


def test_keys_stay_when_files_are_split_otherwise(spark, tmp_path):
    path = str(tmp_path / "some docs")
    spark.range(400).repartition(4).write.parquet(path)
    docs = with_row(spark.read.parquet(path).where("id >= 10"))
    found = []
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        for parts in ("1", "8"):
            spark.conf.set("spark.sql.files.minPartitionNum", parts)
            found.append({r["id"]: r[ROW] for r in docs.select("id", ROW).collect()})
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert found[0] == found[1]
    assert len(set(found[0].values())) == 390


def test_rows_made_from_one_stored_row_have_their_own_keys(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.range(10).write.parquet(path)
    docs = with_row(spark.read.parquet(path).select("id", F.explode(F.array(F.lit(1), F.lit(2))).alias("n")))
    assert docs.columns == ["id", "n", ROW]
    assert docs.select(ROW).distinct().count() == 20
