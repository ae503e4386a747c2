"""Small file-system helpers over the Hadoop FileSystem of the session.

They work on any storage Spark can reach (local, HDFS, object stores), so the
publishing steps run the same on a laptop and on a cluster.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._sc = spark.sparkContext
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _gateway(self):
        return self._sc._gateway

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        parent = dst.rstrip("/").rsplit("/", 1)[0]
        self.mkdirs(parent)
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [
            s.getPath().getName()
            for s in self._fs(path).listStatus(self._path(path))
            if s.isDirectory()
        ]

    def replace(self, src: str, dst: str) -> None:
        """Move ``src`` onto ``dst`` in one step, replacing it if present."""
        jvm = self._jvm
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(dst).toUri(), self._conf)
        opts = self._gateway().new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        ctx.rename(self._path(src), self._path(dst), opts)

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: write beside it, then move in place."""
        tmp = f"{path}.{uuid.uuid4().hex[:8]}.inprogress"
        self.mkdirs(path.rstrip("/").rsplit("/", 1)[0])
        out = self._fs(tmp).create(self._path(tmp), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self.replace(tmp, path)

    def read_text(self, path: str) -> str | None:
        if not self.exists(path):
            return None
        stream = self._fs(path).open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_json(self, path: str, value) -> None:
        self.write_text(path, json.dumps(value, sort_keys=True))

    def read_json(self, path: str):
        text = self.read_text(path)
        return None if text is None else json.loads(text)
