"""Where jobs write their tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` (on a
cluster, a distributed file system path every executor can reach).  Only
when the setting is absent and Spark runs in local mode is a private
temporary folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The checkpoint folder of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    chosen = spark.sparkContext._jsc.sc().getCheckpointDir()
    if chosen.isDefined():
        return chosen.get().rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOT:
        return _LOCAL_ROOT[app]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="authlens-")
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOT[app] = root
    return root


def run_folder(spark: SparkSession) -> str:
    """A folder private to this application run: ``<root>/authlens/<app id>``."""
    return f"{shared_root(spark)}/authlens/{spark.sparkContext.applicationId}"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never used location for a table of this run."""
    return f"{run_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps don't repeat its work."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def named_table_path(spark: SparkSession, name: str, source: str) -> str:
    """A stable location for what this run publishes from the folder ``source`` (rewritten
    in place); other folders have locations of their own."""
    own = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{run_folder(spark)}/published/{own}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def folder_state(spark: SparkSession, folder: str) -> str:
    """Changes when a file of the folder, or of a table in it, is added, removed or rewritten."""
    fs, top = _fs(spark, folder)
    seen, waiting = [], [top]
    while waiting:
        for status in fs.listStatus(waiting.pop()):
            if status.isDirectory():
                waiting.append(status.getPath())
            seen.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Give ``source`` the name ``target`` in one step, whatever had it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths, fs = jvm.org.apache.hadoop.fs, _fs(spark, target)[0]
    overwrite = spark.sparkContext._gateway.new_array(getattr(paths, "Options$Rename"), 1)
    overwrite[0] = getattr(paths, "Options$Rename").OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(paths.Path(source), paths.Path(target), overwrite)


def write_csv_file(df: DataFrame, target: str) -> None:
    """A small result as the one CSV file ``target``, with a header; readers see the earlier
    file until the new one is whole."""
    spark, parts = df.sparkSession, f"{target}.{uuid.uuid4().hex}"
    df.coalesce(1).write.option("header", True).csv(parts)
    fs, folder = _fs(spark, parts)
    written = next(s.getPath().toString() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    _replace_file(spark, written, target)
    fs.delete(folder, True)


def write_text_file(spark: SparkSession, text: str, target: str) -> None:
    """``text`` as the file ``target``, replaced in one step."""
    fs, staged = _fs(spark, f"{target}.{uuid.uuid4().hex}")
    out = fs.create(staged)
    out.write(bytearray(text.encode()))
    out.close()
    _replace_file(spark, staged.toString(), target)


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, place = _fs(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


# Independent writes of one step run as concurrent Spark jobs, so executors
# stay busy instead of idling between short jobs.
WRITE_THREADS = 4


def write_concurrently(writes: Iterable[Callable[[], None]]) -> None:
    """Run every write, several at a time; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(w) for w in writes]
        for f in futures:
            f.result()
