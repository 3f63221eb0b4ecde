"""Reading and writing tables.

Parquet is read with a declared schema so that a drifting file fails early
and only the columns a job needs are scanned (Catalyst prunes the rest and
pushes filters into the scan).  CSV is read by header with every column as
text; header names are normalised to snake case so the same staging code
serves CSV and Parquet inputs.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.schemas import RAW_TABLES


# Tables that may come as CSV, and what separates their columns.
CSV_SEPARATORS = {"city_demographics": ";", "airport_codes": ","}

#: How tables are stored: hashed keys take half the space with zstd, and next to none where a file's distinct keys fit its dictionary.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(8 << 20)}


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    It is stored as ``<root>/<name>.parquet``; city demographics and airport
    codes may be the ``.csv`` files they are published as instead.
    """
    path = f"{root.rstrip('/')}/{name}"
    try:
        return scan_parquet(spark, f"{path}.parquet", RAW_TABLES.get(name))
    except AnalysisException as error:
        if name not in CSV_SEPARATORS or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return scan_csv(spark, f"{path}.csv", sep=CSV_SEPARATORS[name])


def snake_case(name: str) -> str:
    """``'Average Household Size'`` -> ``'average_household_size'``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def scan_csv(spark: SparkSession, path: str, sep: str = ",", normalise_names: bool = True) -> DataFrame:
    """Read a CSV file with a header line; every column is text.

    No schema is inferred, so values stay exactly as written: quoted values
    may hold separators, line breaks and doubled quotes.  An empty field is
    NULL.  With ``normalise_names`` the header names become snake case.
    """
    df = spark.read.csv(path, sep=sep, header=True, inferSchema=False, quote='"', escape='"', multiLine=True,
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if normalise_names:
        df = df.toDF(*[snake_case(c) for c in df.columns])
    return df


def scan_csv_delimited(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a CSV with another separator (``;`` by default) and spaced header names."""
    return scan_csv(spark, path, sep=sep)


def sink_parquet_overwrite(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``, whatever the session's overwrite mode; optionally partitioned by columns."""
    writer = df.write.mode("overwrite").options(partitionOverwriteMode="static", **PARQUET_OPTIONS)
    cols = list(partition_by or [])
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str, partition_by: Iterable[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (overwriting) and return the stored table.

    Reading back cuts the lineage: later steps start from the files instead
    of recomputing the plan, which also survives the loss of executors.
    """
    sink_parquet_overwrite(df, path, partition_by)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session temp views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str,
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Register ``tables`` as views and run ``query`` over them.

    ``args`` are bound as named parameters (``:name`` in the query text), so
    user values are never pasted into SQL.
    """
    register_views(spark, tables)
    return spark.sql(query, args=dict(args)) if args else spark.sql(query)


def table_from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows and an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data (``spark.checkpoint.dir``).

    Raises when the session names none: intermediate data must live on storage
    every executor can reach, never on one machine's local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work folder for one run of a job."""
    return f"{shared_work_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: Mapping[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from threads so their jobs overlap.

    Spark schedules jobs submitted from several threads side by side, which
    keeps executors busy when each job alone is small.  Returns each task's
    result by name; the first failure is raised after all tasks finished.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        results, error = {}, None
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                error = error or exc
    if error is not None:
        raise error
    return results
