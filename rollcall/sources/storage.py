"""Stored tables: atomic publication, replacement, CSV exports and file-system checks.

A published table is written to a temporary sibling folder and then renamed into place,
so readers and restarted jobs see either the whole table or none of it. A step never
overwrites a table that its own plan reads.

A replaceable table keeps its name while its rows change. Its folder holds the data of
all versions and one small file, `current`, that names the folders of the version in
force. Replacing the table, or some parts of it, writes new data beside the old and then
swaps that file in a single rename: readers see the old version or the new one, and a
stop before the swap leaves the old one. Old data stays until its owner removes it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def publish(
    df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet",
    check: Callable[[DataFrame], None] | None = None, **options: object
) -> DataFrame:
    """Write df to path atomically; if path already holds a published table, keep it.

    `check` gets the written rows before they are published and may raise to keep them back.
    Returns the table as stored (read back from path).
    """
    spark = df.sparkSession
    if not exists(spark, path):
        tmp = f"{path}.tmp-{uuid.uuid4().hex[:12]}"
        w = df.write.mode("errorifexists").options(**options)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format(fmt).save(tmp)
        if check:
            check(spark.read.schema(df.schema).options(**options).format(fmt).load(tmp))
        fs, src = _fs(spark, tmp)
        _, dst = _fs(spark, path)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst) and not fs.exists(dst):
            raise OSError(f"could not publish {path}")
    return spark.read.schema(df.schema).options(**options).format(fmt).load(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV export with quoted fields; whole or not there at all."""
    publish(df, path, fmt="csv", header=True, escape='"')


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV export with an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below path (empty when path does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def _version(spark: SparkSession, path: str) -> dict | None:
    """The schema and the data folders, by part, of the version in force."""
    fs, p = _fs(spark, f"{path}/current")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return json.loads(stream.readLine())
    finally:
        stream.close()


def _put_in_force(spark: SparkSession, path: str, version: dict) -> None:
    """Swap the file `current` in one rename."""
    jvm = spark._jvm
    fs, new = _fs(spark, f"{path}/.current-{uuid.uuid4().hex[:12]}")
    stream = fs.create(new)
    stream.writeBytes(json.dumps(version) + "\n")
    stream.close()
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    _, now = _fs(spark, f"{path}/current")
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(new).toUri(), spark._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(new), fs.makeQualified(now), how
    )


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether a replaceable table has ever been stored at path."""
    return exists(spark, f"{path}/current")


def read_table(spark: SparkSession, path: str, parts: list[str] | None = None) -> DataFrame:
    """The version in force, or only some of its parts. Later replacements don't touch what was read here."""
    version = _version(spark, path)
    schema = StructType.fromJson(version["schema"])
    folders = [f"{path}/{folder}" for part, folder in version["parts"].items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_table(df: DataFrame, path: str, part: Column | None = None, only: list[str] | None = None) -> DataFrame:
    """Replace the table at path by df; returns it as stored.

    `part` splits the table into named parts. With `only`, just these parts are replaced (one that df
    has no rows for disappears) and the others keep their data unwritten; df must lie within them.
    df may read the table itself.
    """
    spark = df.sparkSession
    data = f"data-{uuid.uuid4().hex[:12]}"
    if part is None:
        df.write.parquet(f"{path}/{data}/_part=all")
    else:
        name = F.coalesce(part.cast("string"), F.lit("none"))
        df.withColumn("_part", name).write.partitionBy("_part").parquet(f"{path}/{data}")
    written = {n.removeprefix("_part="): f"{data}/{n}" for n in list_children(spark, f"{path}/{data}") if n.startswith("_part=")}
    before = _version(spark, path) if only is not None else None
    kept = {p: folder for p, folder in (before or {"parts": {}})["parts"].items() if p not in only} if before else {}
    _put_in_force(spark, path, {"schema": df.schema.jsonValue(), "parts": kept | written})
    return read_table(spark, path)
