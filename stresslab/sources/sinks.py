"""Writers for score files, reports and intermediate tables. All fail where the path exists: nothing is replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_score_file(scores: DataFrame, path: str, single_file: bool = False, order_by: str | None = None) -> str:
    """Write a score table as headed CSV.

    By default the rows are written in parallel, one part per partition. A single
    sorted part is written only on request, for small files meant for people.
    """
    out = scores
    if single_file:
        out = out.orderBy(order_by or out.columns[0]).coalesce(1)
    out.write.option("header", "true").csv(path)
    return path


def write_json_report(report: DataFrame, path: str) -> str:
    """Write a (small) report DataFrame as JSON lines in one part."""
    report.coalesce(1).write.json(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Parquet table."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json_document(spark, document: dict, path: str) -> str:
    """Write one small nested JSON document (a report) as a single text part."""
    import json

    spark.createDataFrame([(json.dumps(document, indent=2, sort_keys=False),)], "value string") \
        .coalesce(1).write.text(path)
    return path
