"""Session settings and the shared work folder used for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: A task sorts its bucket several times at once, which has to fit its memory.
BUCKET_ROWS = 100_000

# Settings the jobs rely on: adaptive execution re-plans joins by measured size and splits skewed
# partitions; a fixed session time zone keeps TIMESTAMP_NTZ handling stable. Constraint
# propagation is off because the feed cleaning derives dozens of columns from one another and the
# optimizer's constraint sets grow combinatorially with them (planning alone exhausts the heap).
RUNTIME_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.constraintPropagation.enabled": "false",
    # Season rows take some fifteen times their compressed size in a task, which sorts them by their bucket.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Above this size the JVM leaves generated methods uncompiled; Spark's own iterators are faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

RECOMMENDED_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "panelforge") -> SparkSession:
    """A local session for tests and small runs, with a fresh checkpoint folder if none is set."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to a session someone else built."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is used as it is. Only a
    local session without one gets a fresh temporary folder, because a machine-local folder would
    not survive the loss of an executor on a cluster.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="panelforge-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder for tables a job writes."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table written once to a fresh folder of the shared work folder and read back, so that several
    steps can read it without computing it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def buckets_for(df: DataFrame) -> int:
    """As many buckets as there are shuffle partitions, or more, so that on average none has over ``BUCKET_ROWS`` rows."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // BUCKET_ROWS))


def stored_by(df: DataFrame, key: str, name: str, parts: int) -> DataFrame:
    """Like :func:`stored`, with the rows of each ``key`` value in one of ``parts`` buckets: joins, groups and windows
    over the key then read the table without moving its rows again. Tables of as many buckets fit together."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    df.repartition(parts, key).write.bucketBy(parts, key).option("path", path).format("parquet").saveAsTable(table)
    found = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry alone; the files stay where the table reads them
    return found


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables directly below ``folder`` whose write completed, by name: Spark leaves
    ``_SUCCESS`` only after every task of a write has committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    base = path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = [status.getPath() for status in fs.listStatus(base) if status.isDirectory()]
    return sorted(p.toString() for p in found if fs.exists(path(p, "_SUCCESS")))


def publish_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a finished folder its public name in one step; raises an error if that name is taken.

    HDFS does this atomically. Object stores without an atomic rename need a single writer.
    """
    jvm, hadoop = spark.sparkContext._jvm, spark.sparkContext._jvm.org.apache.hadoop.fs
    old, new = hadoop.Path(source), hadoop.Path(target)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = hadoop.FileContext.getFileContext(new.getFileSystem(conf).getUri(), conf)
    files.mkdir(new.getParent(), hadoop.permission.FsPermission.getDirDefault(), True)
    files.rename(old, new, spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0))


def input_state(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of all files below the paths, as text."""
    path, lines = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, []
    for name in paths:
        base = path(name)
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(base, True) if fs.exists(base) else None
        while files is not None and files.hasNext():
            status = files.next()
            lines.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(lines))
