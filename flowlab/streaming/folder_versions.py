"""Reading a landing folder whose files may be written again: every version of a file is read whole, once.

Spark's file stream remembers paths, so it never looks at a rewritten file
again.  Here each version, a path with its modification time, is noted as a
small file of its own, and the stream runs over these notes.  Its checkpoint
then says which versions were read, across restarts.
"""
from __future__ import annotations

import hashlib
import json
import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.sources.model_store import hadoop_folder

NOTE = "path string, mtime long"


def note_versions(spark: SparkSession, folder: str, notes: str) -> int:
    """Note each version of the folder's files that has no note yet; gives their number.

    Sub-folders and files whose names start with a dot or an underscore, which
    writers use for unfinished files, are left alone.
    """
    files, place = hadoop_folder(spark, folder)
    note_files, note_place = hadoop_folder(spark, notes)
    note_files.mkdirs(note_place)
    known = {s.getPath().getName() for s in note_files.listStatus(note_place)}
    new = 0
    for status in files.listStatus(place):
        path, mtime = status.getPath().toString(), status.getModificationTime()
        if status.isDirectory() or status.getPath().getName()[0] in "._":
            continue
        name = f"{mtime}-{hashlib.sha256(path.encode()).hexdigest()}.json"
        if name in known:
            continue
        # readers skip names with a leading underscore until the note is complete
        _, unfinished = hadoop_folder(spark, f"{notes}/_{name}")
        out = note_files.create(unfinished, True)
        out.write(bytearray(json.dumps({"path": path, "mtime": mtime}).encode()))
        out.close()
        note_files.rename(unfinished, hadoop_folder(spark, f"{notes}/{name}")[1])
        new += 1
    return new


def version_lines(spark: SparkSession, versions: DataFrame) -> DataFrame:
    """The lines of some versions (file_path, file_mtime, line), read where they lie.

    ``versions`` has a row for each (path, mtime), as many as a batch takes.
    One that was replaced before it could be read gives no lines; what replaced
    it has a note of its own.
    """
    rows = versions.collect()
    files, _ = hadoop_folder(spark, rows[0]["path"]) if rows else (None, None)
    there = sorted({r["path"] for r in rows if files.exists(spark._jvm.org.apache.hadoop.fs.Path(r["path"]))})
    lines = "file_path string, file_mtime timestamp, line string"
    if not there:
        return spark.createDataFrame([], lines)
    # names are taken as they are, not as patterns
    found = spark.read.text([re.sub(r"([\[\]{}*?\\])", r"\\\1", p) for p in there], lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"), F.col("value").alias("line"))
    wanted = F.broadcast(versions.select(F.timestamp_millis("mtime").alias("file_mtime"),
                                         F.element_at(F.split("path", "/"), -1).alias("name")).distinct())
    name = F.element_at(F.split(F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B"))), "/"), -1)
    return found.withColumn("name", name).join(wanted, ["file_mtime", "name"], "left_semi").select(
        "file_path", "file_mtime", "line")


def follow_folder(spark: SparkSession, folder: str, work_dir: str, process: Callable[[DataFrame, int], None],
                  files_at_once: int = 1000, every_seconds: float | None = None) -> None:
    """Hand the lines of each new file version in ``folder`` to ``process(lines, batch_id)``.

    Returns when all versions there are have been read, or looks again every so
    many seconds for good.  ``work_dir`` keeps the notes and the checkpoint:
    with the same one a later run goes on where this one stopped.  After a stop
    half-way a batch comes again with the same lines and id, so ``process``
    should replace what an earlier try of that id wrote.
    """
    notes = f"{work_dir.rstrip('/')}/notes"
    while True:
        note_versions(spark, folder, notes)
        query = (spark.readStream.schema(NOTE).option("maxFilesPerTrigger", str(files_at_once)).json(notes).writeStream
                 .foreachBatch(lambda batch, batch_id: process(version_lines(batch.sparkSession, batch), batch_id))
                 .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()
        if every_seconds is None:
            return
        time.sleep(every_seconds)
