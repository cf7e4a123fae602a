"""Tables kept in versions: every published version stays readable as it was.

The rows of a table lie in parts (such as months). A version is a small file that
names, for each part, the folder with its rows; a new version writes only the
parts that it changes and shares the others. The file appears under its number in
one step, after all rows are written, so readers see a version whole or not at
all, and a write that stops leaves the version before as the latest. Of two writers
that start from the same version, the second fails and can begin again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T


class VersionConflict(Exception):
    """Another writer published a version since the one that this write started from."""


def _files(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for ``path``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the published versions, ascending."""
    fs, folder = _files(spark, f"{path}/versions")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0] != ".")


def describe(spark: SparkSession, path: str, number: int | None) -> dict:
    """``label`` and ``parts`` (folder of each part) of a version; None is the empty table before the first."""
    if number is None:
        return {"label": None, "parts": {}}
    fs, file = _files(spark, f"{path}/versions/{number:08d}.json")
    stream = fs.open(file)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_version(spark: SparkSession, path: str, schema: T.StructType, number: int | None,
                 parts: list[str] | None = None) -> DataFrame:
    """The rows of a version, or only those of some ``parts``."""
    folders = describe(spark, path, number)["parts"]
    chosen = [f"{path}/{f}" for p, f in sorted(folders.items()) if parts is None or p in parts]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def publish_version(spark: SparkSession, path: str, rows: DataFrame, part: Column, base: int | None,
                    label: str | None = None) -> int:
    """Publish ``rows``, the whole content of the parts they lie in, over version ``base``; returns the new number.

    ``part`` gives each row's part, a text of letters, digits and hyphens. Parts
    without rows here stay as in ``base``.
    """
    folder = f"data/{uuid.uuid4().hex}"
    rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{folder}")
    fs, written = _files(spark, f"{path}/{folder}")
    names = [f.getPath().getName() for f in fs.listStatus(written)]
    parts = describe(spark, path, base)["parts"] | {
        n.removeprefix("part="): f"{folder}/{n}" for n in names if n.startswith("part=")}
    number = 0 if base is None else base + 1
    _put(spark, f"{path}/versions", f"{number:08d}.json", json.dumps({"label": label, "base": base, "parts": parts}))
    return number


def _put(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a file that appears whole under its name, unless the name is taken."""
    jvm = spark.sparkContext._jvm
    fs, draft = _files(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(text.encode())
    stream.close()
    _, file = _files(spark, f"{folder}/{name}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(file), options)
    except Exception as e:
        fs.delete(draft, False)
        if fs.exists(file):
            raise VersionConflict(f"{folder}/{name} was published by another writer") from e
        raise
