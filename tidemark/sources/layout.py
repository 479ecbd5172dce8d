"""Cells stored by entity, so that joins and lookups by entity needn't regroup them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.workbook import ENTITY


def write_by_entity(cells: DataFrame, folder: str, buckets: int) -> DataFrame:
    """Write ``cells`` as a table whose files hold one bucket of entities each; returns it with the
    number of the ``bucket``.

    An entity lies in one bucket, and the entities of a workbook are spread over all of them. A
    table that is dealt by entity into as many parts joins this one without an exchange.
    """
    spark, name = cells.sparkSession, f"cells_by_entity_{uuid.uuid4().hex[:12]}"
    dealt = cells.repartition(buckets, *ENTITY)  # as the buckets are, so each task writes one file
    dealt.write.bucketBy(buckets, *ENTITY).sortBy(*ENTITY).option("path", folder).saveAsTable(name)
    return spark.table(name).withColumn("bucket", F.pmod(F.hash(*ENTITY), F.lit(buckets)))
