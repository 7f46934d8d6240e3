"""Stored tables that readers always see whole.

A table is a list of Parquet folders that never change once written. A small numbered list names the
folders of every table under one root, and readers follow the highest complete number. Publishing
writes the next number, so it switches any number of tables at once; a write that fails, or a table
that nobody publishes, leaves readers with what they had.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

LISTS = "_published"


class StoredTables:
    """The tables under ``root``, a folder that all machines share.

    ``marks`` are values published together with tables, such as the last batch a table holds.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()

    # Hadoop's file system calls reach whatever store the root lies in.
    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("x").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        folder, files = self._path(LISTS), self._files()
        if not files.exists(folder):
            return []
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return sorted((int(n.removesuffix(".json")) for n in names if n.endswith(".json")), reverse=True)

    def _state(self) -> dict:
        for number in self._numbers():
            stream = self._files().open(self._path(f"{LISTS}/{number}.json"))
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # else its writer hasn't finished
                return json.loads(text)
        return {"tables": {}, "marks": {}}

    def names(self) -> list[str]:
        """Tables that readers can see."""
        return sorted(self._state()["tables"])

    def mark(self, name: str):
        """A value published with the tables, None if there is none."""
        return self._state()["marks"].get(name)

    def folders(self, name: str) -> list[str]:
        """The folders that hold the table now; none if there is no such table."""
        return self._state()["tables"].get(name, [])

    def read(self, name: str) -> DataFrame:
        """The table as last published. The frame keeps reading the same files when others are published."""
        folders = self.folders(name)
        if not folders:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return self.scan(folders)

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """The rows of folders that ``write`` returned, published or not."""
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def write(self, name: str, df: DataFrame) -> str:
        """Store ``df`` out of readers' sight; returns its folder for ``publish``."""
        folder = f"{name}/{uuid.uuid4().hex}"
        self._written.add(folder)
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, replaced: Mapping[str, str] | None = None, added: Mapping[str, str] | None = None,
                marks: Mapping[str, object] | None = None, instead_of: Iterable[str] | None = None) -> None:
        """Show readers all of these at once: tables replaced whole, rows added to tables, and marks.

        With ``instead_of``, a replaced table loses only these folders, so rows that were added
        while the replacement was written stay.
        """
        while True:
            state, number = self._state(), max(self._numbers(), default=0) + 1
            tables = dict(state["tables"])
            for name, folder in (replaced or {}).items():
                newer = [] if instead_of is None else [f for f in tables.get(name, []) if f not in instead_of]
                tables[name] = [folder, *newer]
            for name, folder in (added or {}).items():
                tables[name] = [*tables.get(name, []), folder]
            text = json.dumps({"tables": tables, "marks": state["marks"] | dict(marks or {})}) + "\n"
            try:
                stream = self._files().create(self._path(f"{LISTS}/{number}.json"), False)
            except Py4JJavaError as error:
                if "AlreadyExists" in str(error.java_exception) or "already exists" in str(error.java_exception):
                    continue  # someone else published: start from their list
                raise
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()
            return

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table whole and return a scan of what was written."""
        folder = self.write(name, df)
        self.publish({name: folder})
        return self.scan([folder])

    def discard_unpublished(self) -> None:
        """Remove what this object has written and no reader can see, such as tables that failed a check
        or parts that a compaction replaced. Frames that still read those folders stop working."""
        seen = {folder for folders in self._state()["tables"].values() for folder in folders}
        for folder in sorted(self._written - seen):
            self._files().delete(self._path(folder), True)
            self._written.discard(folder)

    def unused_folders(self) -> list[str]:
        """Folders of known tables that readers no longer see, by full path, whoever wrote them.

        Nothing here removes them, since a running query or an unfinished publication may need them.
        """
        tables, files = self._state()["tables"], self._files()
        return sorted(f"{self.root}/{name}/{status.getPath().getName()}" for name, folders in tables.items()
                      for status in files.listStatus(self._path(name))
                      if f"{name}/{status.getPath().getName()}" not in folders)


def table_at(spark: SparkSession, path: str) -> tuple[StoredTables, str]:
    """The stored tables that ``path`` belongs to, and the table's name among them."""
    root, _, name = path.rstrip("/").rpartition("/")
    return StoredTables(spark, root), name
