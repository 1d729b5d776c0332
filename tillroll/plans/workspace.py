"""Where jobs keep the tables and checkpoints they write.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a cluster). A job's folder is derived from its name and its source path, so
running a job twice over the same source replaces its own output instead of adding a
second copy, and two sources never share a folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Version of the folder layout jobs write; a new layout never reads an older one's state.
LAYOUT_VERSION = "3"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If the session names none and runs in local mode, a fresh folder is made under the
    system temporary folder and set as the checkpoint folder. On a cluster a missing
    setting is an error, since a machine-local folder is not visible to all executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return os.path.dirname(current.rstrip("/"))
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Folder for one job's output over one source path."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark).rstrip('/')}/tillroll/v{LAYOUT_VERSION}/{job}/{digest}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` completed (its _SUCCESS marker exists)."""
    marker, fs = _hadoop_path(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def _source_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Length and modification time of every file under ``path``."""
    hpath, fs = _hadoop_path(spark, path)
    found, files = fs.listFiles(hpath, True), {}
    while found.hasNext():
        status = found.next()
        files[status.getPath().toString()] = f"{status.getLen()}:{status.getModificationTime()}"
    return files


def current_generation(spark: SparkSession, source: str, folder: str) -> str:
    """Folder for the state of streams over ``source``, new once a known file has changed.

    ``folder`` keeps a list of the source files seen so far. Added files leave the
    generation as it is; a changed or removed file starts the next one.
    """
    files = _source_files(spark, source)
    hpath, fs = _hadoop_path(spark, f"{folder}/source_files.json")
    known = {"generation": 0, "files": {}}
    if fs.exists(hpath):
        stream = fs.open(hpath)
        known = json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        stream.close()
    changed = any(files.get(name) != state for name, state in known["files"].items())
    generation = known["generation"] + changed
    if changed or files != known["files"]:
        stream = fs.create(hpath, True)
        stream.write(json.dumps({"generation": generation, "files": files}).encode("utf-8"))
        stream.close()
    return f"{folder}/{generation}"
