"""Snapshots delivered as headed CSV files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresslab import layout
from stresslab.plans.common import snapshots
from stresslab.sources.tables import read_csv_table, read_snapshots

SCHEMA = T.StructType([T.StructField("ID", T.StringType()), T.StructField("region", T.StringType()),
                       T.StructField("arpu", T.DoubleType()), T.StructField("age", T.LongType())])


def _file(tmp_path, text: str, name: str = "t.csv") -> str:
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


def test_cells_keep_their_text_and_type(spark, tmp_path):
    path = _file(tmp_path, 'age,ID,note,region,arpu\n31,a,,"",0.1\n,b,x," North, ""old""\r\ntown ",NaN\n12.0,c,y,NA,-Infinity\n7,d,,,\n8,e,,null,1e-300\n"",f,, Sud,\n')
    rows = {r["ID"]: (r["region"], repr(r["arpu"]), r["age"]) for r in read_csv_table(spark, path, SCHEMA).collect()}
    assert rows == {"a": ("", "0.1", 31), "b": (' North, "old"\r\ntown ', "nan", None), "c": ("NA", "-inf", 12),
                    "d": (None, "None", 7), "e": ("null", "1e-300", 8), "f": (" Sud", "None", None)}
    assert read_csv_table(spark, path, SCHEMA).columns == ["ID", "region", "arpu", "age", "note"]


@pytest.mark.parametrize("cell", ["12.5,1", "old,1", "1,x"])
def test_unreadable_numbers_are_errors(spark, tmp_path, cell):
    with pytest.raises(Exception, match="holds no"):
        read_csv_table(spark, _file(tmp_path, f"ID,region,age,arpu\na,b,{cell}\n"), SCHEMA).collect()


def test_snapshot_jobs_read_csv_as_stored_tables(spark, sf001, tmp_path):
    stored = dict(zip(("train_snapshots", "test_snapshots"), snapshots(spark, sf001)))
    spark.read.parquet(f"{sf001}/data_dictionary.parquet").toPandas().to_csv(tmp_path / "data_dictionary.csv", index=False)
    for name, table in stored.items():
        shuffled = table.select(*sorted(table.columns))
        (shuffled.write.option("header", True).option("escape", '"').option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{name}.csv")))
    for (name, table), loaded in zip(stored.items(), snapshots(spark, str(tmp_path))):
        assert loaded.schema.names == table.schema.names and [f.dataType for f in loaded.schema] == [f.dataType for f in table.schema], name
        # As text, since NaN differs from itself and a missing cell must not pass for it.
        cells = F.to_json(F.struct(*[F.col(c).cast("string") for c in table.columns]), {"ignoreNullFields": "false"})
        assert loaded.select(cells).exceptAll(table.select(cells)).isEmpty() and loaded.count() == table.count()


def test_absent_declared_columns_are_errors(spark, sf001, tmp_path):
    spark.read.parquet(f"{sf001}/data_dictionary.parquet").write.parquet(str(tmp_path / "data_dictionary.parquet"))
    for name in ("train_snapshots", "test_snapshots"):
        spark.read.parquet(f"{sf001}/{name}.parquet").drop("arpu").limit(2).write.option("header", True).csv(str(tmp_path / f"{name}.csv"))
    with pytest.raises(ValueError, match="lacks declared columns: arpu"):
        read_snapshots(spark, str(tmp_path))
    assert layout.LABEL in spark.read.option("header", True).csv(str(tmp_path / "train_snapshots.csv")).columns
