"""Ordered export files and cells stored by entity."""

import os

from pyspark.sql import functions as F

from tests.test_target import record
from tidemark import schemas
from tidemark.operators.export import read_sorted, write_sorted
from tidemark.sources.layout import write_by_entity
from tidemark.sources.tables import read_table


def test_export_is_ordered_across_files_and_resumes_at_any_entity(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files for few rows
    try:
        rows = [record(i % 40, "F", str(i)) for i in range(400)] + [record(0, "Name", f"10PC{i}", deleted=True) for i in range(200)]
        rows = [(*r[:13], sort, *r[14:]) for r in rows for sort in (7, 3, 990)]
        records = spark.createDataFrame(rows, schemas.STAGED_WITH_FLAG)
        folder = str(tmp_path / "export")
        files = write_sorted(records, folder).orderBy("file_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = read_sorted(spark, folder)
    assert found.drop("file_no", "position").exceptAll(records).count() == 0 and found.count() == len(rows)
    order = [(r.magtemplates_id, r.row_id, r.sort_order) for r in found.orderBy("file_no", "position").collect()]
    assert order == sorted(order)
    assert [f.file_no for f in files] == list(range(1, len(files) + 1)) and len(files) > 2
    assert sum(f.records for f in files) == len(rows) and all(a.last <= b.first for a, b in zip(files, files[1:]))
    assert found.groupBy("file_no").agg((F.max("position") == F.count("*")).alias("dense")).filter("not dense").count() == 0
    for start in ((10, 0), (10, 17), (10, 999999), (11, 0)):
        rest = read_sorted(spark, folder, start)
        assert rest.count() == sum((o[0], o[1]) >= start for o in order)


def test_cells_by_entity_join_without_regrouping(spark, data_dir, tmp_path):
    cells = read_table(spark, os.path.join(data_dir, "odd"), "cells")
    stored = write_by_entity(cells, str(tmp_path / "cells"), 8)
    assert stored.drop("bucket").exceptAll(cells).count() == 0 and stored.count() == cells.count()
    key = ["magtemplates_id", "row_id"]
    assert stored.groupBy(*key).agg(F.count_distinct("bucket").alias("n")).filter("n > 1").count() == 0
    largest = stored.groupBy("magtemplates_id").agg(F.count_distinct("bucket").alias("n"), F.count("*").alias("rows")).orderBy(F.desc("rows")).first()
    assert largest.n == 8
    file = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c", 1).cast("int")
    assert stored.filter(file != F.col("bucket")).count() == 0
    wanted = cells.select(*key).distinct().repartition(8, *key)
    plan = stored.hint("merge").join(wanted, key)._jdf.queryExecution().executedPlan().toString()
    side = plan[plan.index("cells_by_entity") - 400 : plan.index("cells_by_entity")]
    assert "SortMergeJoin" in plan and "Exchange" not in side
