"""Test that rows with the same ID and text are deduplicated to one row without causing partition skew."""

import pytest
from pyspark.sql import functions as F

from fleetmeter.llm.exact_dedup import mark_copies
from fleetmeter.llm.near_dedup import mark_near_copies
from tests.support.builders import settings

NUM_ROWS = 3_000


@pytest.mark.parametrize("mark", [mark_copies, mark_near_copies])
def test_rows_with_null_id_and_text_do_not_skew_partitions(spark, mark):
    doc_id = F.when(F.col("id") % 3 > 0, F.col("id"))
    docs_df = spark.range(NUM_ROWS).select(
        doc_id.alias("doc_id"), F.concat(F.lit("text "), doc_id).alias("text")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        marked_pdf = mark(docs_df).withColumn("task", F.spark_partition_id()).toPandas()
    has_null_id = marked_pdf.doc_id.isna()
    assert (
        len(marked_pdf),
        marked_pdf.kept[has_null_id].sum(),
        marked_pdf.kept[~has_null_id].all(),
    ) == (NUM_ROWS, 1, True)
    assert marked_pdf.task.value_counts().max() < NUM_ROWS / 5
