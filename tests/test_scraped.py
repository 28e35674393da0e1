from pyspark.sql import functions as F

from lakecurate.sources.scraped import read_table


def test_a_scan_of_few_tasks_is_spread_without_sorting_its_rows(spark, tmp_path, capsys):
    spark.range(4000).select(F.col("id").cast("string").alias("internal_id")).coalesce(1).write.parquet(f"{tmp_path}/notices.parquet")
    for with_position in (False, True):
        rows = read_table(spark, str(tmp_path), "notices", with_position=with_position, spread=True)
        assert rows.columns == ["internal_id"] + ["_pos"] * with_position
        assert rows.select("internal_id").distinct().count() == rows.count() == 4000
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)
        rows.explain()
        assert "RoundRobin" not in capsys.readouterr().out  # Spark sorts all rows of a task before it deals them out in turn
