"""Table readers.

Tables are Parquet files named ``{name}.parquet`` in one folder, or headed CSV
files. Snapshot tables can be read with the schema declared by the column
dictionary, so a wrong physical type fails at read time instead of silently
changing the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stresslab.session import path_exists

# Declared dictionary types and the Spark type a snapshot column of that kind is read as.
DECLARED_TYPES = {
    "string": T.StringType(),
    "object": T.StringType(),
    "float64": T.DoubleType(),
    "int64": T.LongType(),
    "binary": T.IntegerType(),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Whether a table of the folder is there as headed CSV and not as Parquet."""
    return not path_exists(spark, table_path(data_dir, name)) and path_exists(spark, csv_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table of a data folder, optionally with a declared schema: ``{name}.parquet``, or a headed
    ``{name}.csv`` (a file or a folder of files) where there is no Parquet table."""
    if is_csv(spark, data_dir, name):
        return read_csv_table(spark, csv_path(data_dir, name), schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def dictionary_schema(dictionary: DataFrame, exclude: tuple[str, ...] = ()) -> T.StructType:
    """Build a StructType from a column dictionary (column_name, data_type, ...).

    The dictionary is a small fixed-size table (one row per snapshot column), so
    it is collected to the driver; its row order is the column order.
    """
    rows = dictionary.select("column_name", "data_type").collect()
    fields = []
    for row in rows:
        if row["column_name"] in exclude:
            continue
        kind = DECLARED_TYPES.get(row["data_type"].strip().lower())
        if kind is None:
            raise ValueError(f"unknown declared type {row['data_type']!r} for {row['column_name']!r}")
        fields.append(T.StructField(row["column_name"], kind, True))
    return T.StructType(fields)


def read_snapshots(spark: SparkSession, data_dir: str, dictionary_table: str = "data_dictionary",
                   label: str = "liquidity_stress_next_30d") -> tuple[DataFrame, DataFrame]:
    """Read the labelled and unlabelled snapshot tables with the dictionary's types.

    A declared column other than the label that a table lacks is an error; undeclared columns are kept
    after the declared ones, with the types they are stored with."""
    dictionary = read_table(spark, data_dir, dictionary_table)
    declared = dictionary_schema(dictionary)
    without_label = T.StructType([f for f in declared.fields if f.name != label])
    tables = []
    for name, schema in (("train_snapshots", declared), ("test_snapshots", without_label)):
        found = read_table(spark, data_dir, name, schema if is_csv(spark, data_dir, name) else None)
        absent = [f.name for f in schema.fields if f.name not in found.columns and f.name != label]
        if absent:
            raise ValueError(f"{name} lacks declared columns: {', '.join(absent)}")
        extra = [f for f in found.schema.fields if f.name not in schema.names]
        tables.append(found if is_csv(spark, data_dir, name) else read_table(spark, data_dir, name, T.StructType([*schema.fields, *extra])))
    return tables[0], tables[1]


# Stands for a missing cell while a file is parsed; longer than any code that a file may use for one.
_MISSING = "\u0000missing cell\u0000"


def _typed(name: str, kind: T.DataType) -> str:
    """SQL that turns a text cell into its declared type. A cell that cannot be read is an error, not a missing value.

    Whole numbers may be written with a decimal point, as tools do that keep columns with gaps as fractions."""
    cell = "`" + name.replace("`", "``") + "`"
    if isinstance(kind, T.StringType):
        return cell
    number = f"try_cast({cell} AS {kind.simpleString()})"
    if isinstance(kind, (T.LongType, T.IntegerType)):
        exact = f"try_cast({cell} AS DECIMAL(38, 6))"
        number = f"coalesce({number}, IF({exact} = floor({exact}), try_cast({exact} AS {kind.simpleString()}), NULL))"
    failure = f"CAST(raise_error(concat('column {name.replace(chr(39), '')} holds no {kind.simpleString()}: ', {cell})) AS {kind.simpleString()})"
    return f"IF({cell} IS NULL OR {cell} = '', NULL, coalesce({number}, {failure})) AS {cell}"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed, comma-separated files; with no schema, column types are inferred.

    Columns are matched by their header, in any order; all files of a folder need the same header. An empty
    cell is missing, a quoted empty one is an empty text. Quoted text may hold commas, line breaks and doubled
    quotes, and keeps its blanks. Columns that the schema lacks stay text, and declared ones that the file lacks
    are left out. A file with line breaks in its cells cannot be split, so large deliveries should come in many files."""
    reader = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
              .option("nullValue", _MISSING).option("emptyValue", "").option("enforceSchema", False).option("mode", "FAILFAST"))
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    cells = reader.csv(path)
    kinds = {f.name: f.dataType for f in schema.fields}
    order = [*(f.name for f in schema.fields if f.name in cells.columns), *(c for c in cells.columns if c not in kinds)]
    return cells.selectExpr(*[_typed(c, kinds.get(c, T.StringType())) for c in order])
