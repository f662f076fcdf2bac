"""The writing jobs do their stated steps: file counts, append or replace, side outputs, reruns."""

import os
from decimal import Decimal as D

from conftest import data_dir
from fixtures import write_tables
from pyspark.sql import functions as F

from retailflow.plans import line_export


def _data_files(folder):
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_parsed_lines_set_rejects_aside_with_reasons(spark, scratch):
    rejects = os.path.join(scratch, "rejects")
    valid = line_export.order_lines_parsed(spark, data_dir("odd"), rejects).count()
    rejected = spark.read.parquet(rejects)
    total = spark.read.parquet(f"{data_dir('odd')}/order_item_lines.parquet").count()
    assert valid + rejected.count() == total
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert {"blank", "comment", "header", "field_count"} <= {r.reason for r in rejected.select("reason").distinct().collect()}


def test_reject_counts_cover_every_rejected_line(spark, scratch):
    # Made-up export lines, some of them broken on purpose.
    lines = ["1,7,5,1,2.50,2.50", "1,7,5,1,2.50,2.50", "2,7,5,1,1.00,1.00", "", "  ", "# note", "3,x,5,1,2,2", "4,7", "5,7,5,1,N/A,2"]
    folder = write_tables(spark, os.path.join(scratch, "raw"), {"order_item_lines": [(line,) for line in lines]})
    counts_path = os.path.join(scratch, "counts")
    assert [tuple(r) for r in line_export.order_revenue_from_text(spark, folder, counts_path).collect()] == [(7, D("3.50"))]
    counted = {r.reason: r.lines for r in spark.read.parquet(counts_path).collect()}
    assert counted == {"blank": 2, "comment": 1, "bad_id": 1, "field_count": 1, "bad_number": 1}
