"""Step store: the tables every job writes and later jobs read.

Derived steps live in a folder named by a fingerprint of all input files, the
code and the job's arguments, so new data or other arguments give new results.
Each step output is a Parquet table and counts as finished once Spark's
committer has written its ``_SUCCESS`` marker: a chain that stops part way
resumes at the first unfinished step, and a finished step is read back.

Tables maintained by upserts (live map elements, current places, stream state)
live in a folder named by the source alone, which stays when files arrive. They
are kept as numbered versions. A version counts once its pointer file exists,
which is made by a rename after all its data is written. If a file that a
table was built from changes or disappears, the table starts anew.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .tables import read_table

STORE_CONF = "wherewise.store.dir"
# Optional run key: when set, it names the store folder instead of the
# fingerprint of inputs and code, so a rerun can pick up an earlier run.
STORE_KEY_CONF = "wherewise.store.key"


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _jvm_fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, p = _jvm_fs(spark, path)
    stream = fs.open(p)
    jvm = spark.sparkContext._jvm
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file that appears whole or not at all."""
    part = f"{path}.{uuid.uuid4().hex}.tmp"
    write_text(spark, part, text)
    fs, p = _jvm_fs(spark, path)
    if not fs.rename(_jvm_fs(spark, part)[1], p):
        raise OSError(f"cannot create {path}")


def latest_number(spark: SparkSession, folder: str) -> int | None:
    """The highest number that names a file in the folder."""
    fs, p = _jvm_fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return max((int(n) for n in names if n.isdigit()), default=None)


def list_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every file at or below a path."""
    fs, p = _jvm_fs(spark, path)
    out, found = {}, fs.listFiles(p, True) if fs.exists(p) else None
    while found is not None and found.hasNext():
        st = found.next()
        out[str(st.getPath().toUri().getPath())] = [int(st.getLen()), int(st.getModificationTime())]
    return dict(sorted(out.items()))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; a local session without one gets its own.

    ``setCheckpointDir`` adds a per-context subfolder; its parent is the
    folder that was named, which stays the same across sessions.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if named:
        if not current:
            sc.setCheckpointDir(named)
        return named
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    target = f"{warehouse.rstrip('/')}/checkpoints"
    sc.setCheckpointDir(target)
    return target


def _code_version() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha1()
    for base, _dirs, files in sorted(os.walk(root)):
        for f in sorted(files):
            if f.endswith(".py"):
                with open(os.path.join(base, f), "rb") as fh:
                    h.update(f.encode())
                    h.update(fh.read())
    return h.hexdigest()[:12]


CODE_VERSION = _code_version()


class Store:
    """Step outputs for one input data set and one set of job arguments."""

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None, arguments: str = ""):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        if root is not None:
            self.root = root.rstrip("/")
            self.kept = f"{self.root}/maintained"
            return
        base = spark.conf.get(STORE_CONF, None) or f"{checkpoint_dir(spark).rstrip('/')}/wherewise"
        run = spark.conf.get(STORE_KEY_CONF, None) or ""
        name = lambda *parts: hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
        files = "" if run else CODE_VERSION + json.dumps(list_files(spark, self.source_dir))
        self.root = f"{base.rstrip('/')}/{name(run, self.source_dir, files, arguments)}"
        self.kept = f"{base.rstrip('/')}/maintained/{name(run, self.source_dir)}"

    def maintained(self, table: str) -> str:
        """Folder of what is kept current from a raw table, the same until one of its known files changes."""
        folder = f"{self.kept}/{table}"
        files = list_files(self.spark, f"{self.source_dir}/{table}.parquet")
        known, n = {}, latest_number(self.spark, f"{folder}/files")
        generation = 1
        if n is not None:
            seen = json.loads(read_text(self.spark, f"{folder}/files/{n}"))
            known, generation = seen["files"], seen["generation"]
            if any(files.get(k) != v for k, v in known.items()):
                generation += 1
        if files != known:
            write_once(self.spark, f"{folder}/files/{(n or 0) + 1}", json.dumps({"generation": generation, "files": files}))
        return f"{folder}/{generation}"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def step(self, name: str, build: Callable[[], DataFrame], force: bool = False) -> DataFrame:
        """Return the stored table, building and writing it first if needed."""
        if force or not self.done(name):
            build().write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def upserted(self, raw: str, build: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        """The table kept from a raw table's rows, merged with them if files have arrived since."""
        folder = f"{self.maintained(raw)}/table"
        files = json.dumps(list_files(self.spark, f"{self.source_dir}/{raw}.parquet"))
        version = latest_number(self.spark, f"{folder}/current")
        if version is None or read_text(self.spark, f"{folder}/current/{version}") != files:
            rows = self.raw(raw)
            new = build(rows) if version is None else merge(self.spark.read.parquet(f"{folder}/v{version}"), rows)
            version = (version or 0) + 1
            new.write.mode("overwrite").parquet(f"{folder}/v{version}")
            write_once(self.spark, f"{folder}/current/{version}", files)
        return self.spark.read.parquet(f"{folder}/v{version}")

    def mark(self, name: str, text: str = "") -> None:
        write_text(self.spark, f"{self.path(name)}/_DONE", text)

    def marked(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_DONE")
