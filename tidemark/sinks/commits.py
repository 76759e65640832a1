"""Commit records: what readers may see, named in one small file that appears at once."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class CommitLog:
    """Numbered JSON records in a folder.  The one with the greatest number is in force.

    A record is written beside its place and then renamed, so readers find it
    whole or not at all.  Data are written first; the record that names them
    makes them visible.
    """

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._jvm, self._path = jvm, jvm.org.apache.hadoop.fs.Path
        self.folder = folder.rstrip("/")
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def numbers(self) -> list[int]:
        folder = self._path(self.folder)
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json") and n[0].isdigit())

    def read(self, number: int) -> dict:
        stream = self._fs.open(self._path(f"{self.folder}/{number:08d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self) -> dict | None:
        numbers = self.numbers()
        return self.read(numbers[-1]) if numbers else None

    def add(self, record: dict) -> int:
        """Puts a record in force; fails if another writer took its number."""
        number = (self.numbers() or [-1])[-1] + 1
        place, draft = (self._path(f"{self.folder}/{name}") for name in (f"{number:08d}.json", f"_draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()
        if self._fs.exists(place) or not self._fs.rename(draft, place):
            self._fs.delete(draft, False)
            raise RuntimeError(f"another writer has committed {place.toString()}")
        return number
