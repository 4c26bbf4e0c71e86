"""File-system helpers over the Hadoop FileSystem API of the session.

They work on any URI the cluster can reach (HDFS, object stores, local files), and
only touch metadata: listing, renaming and removing folders a job created itself.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def list_files(spark: SparkSession, folder: str, suffix: str | None = None) -> list[tuple[str, int]]:
    """(path, size) of the data files directly in ``folder``, skipping markers."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and (suffix is None or name.endswith(suffix)):
            out.append((st.getPath().toString(), int(st.getLen())))
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    d = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(d):
        fs.delete(d, False)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a staging folder that the calling job created in the same run."""
    fs, p = _fs(spark, folder)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, folder: str) -> None:
    fs, p = _fs(spark, folder)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a model description, for example)."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())
