"""List folders and manage small control files on any file system that Spark can read."""

import json
import re
import uuid
from bisect import bisect
from collections.abc import Collection

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, excluding hidden ones."""
        folder = self._to_path(self.path)
        if not self._store.exists(folder):
            return []
        names = (entry.getPath().getName() for entry in self._store.listStatus(folder))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def hidden_entries(self) -> list[str]:
        """Recursively list entries that Spark readers skip, except `_SUCCESS` and `.crc` files."""
        root, hidden = self.qualified(), []
        pattern = escape_glob(root)
        while self._store.globStatus(self._to_path(f"{pattern}/*")):
            entries = self._store.globStatus(self._to_path(f"{pattern}/[_.]*"))
            hidden += [
                entry.getPath().toString().removeprefix(f"{root}/") for entry in entries
            ]
            pattern += "/[^_.]*"
        return sorted(
            name for name in hidden if not name.endswith(("_SUCCESS", ".crc"))
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._store.makeQualified(self._to_path(self.path)).toString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._to_path(self.qualified()).depth()

    def has(self, name: str) -> bool:
        return self._store.exists(self._child(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise FileExistsError if the target exists or the rename fails."""
        if self.has(new_name) or not self._store.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_json(self, name: str):
        stream = self._store.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content) -> None:
        """Create a JSON file atomically. Raise FileExistsError if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._store.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class ManagedFolder(Folder):
    """A folder with a newly generated unique name. The library only ever deletes these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        self._store.delete(self._to_path(self.path), True)

    def remove_among(self, paths: Collection[str]) -> None:
        """Delete the folder if it is in `paths`; otherwise delete any children listed there."""
        if self.path in paths:
            self.remove()
        for name in self.names():
            if f"{self.path}/{name}" in paths:
                self._store.delete(self._child(name), True)


class TemporaryFolder(ManagedFolder):
    """A new folder under `parent`, deleted when Spark exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-")
        self._made = self._to_path(self.path)
        if not self._store.mkdirs(self._made):
            raise OSError(f"Can't make {self.path}")
        self._store.deleteOnExit(self._made)

    def remove(self) -> None:
        super().remove()
        self._store.cancelDeleteOnExit(self._made)


class VersionPointer:
    """A pointer to the current output, stored as the highest-numbered JSON file in a folder.

    Jobs write to new folders and then advance the pointer. Readers therefore switch atomically,
    a failed job changes nothing, and no job has to delete another job's output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010}.json"

    def _newest(self) -> int:
        """Binary-search the gapless versions for the latest, to avoid listing a stream's many files."""
        upper_bound = 1
        while self._folder.has(self._name(upper_bound)):
            upper_bound *= 2
        return bisect(
            range(1, upper_bound),
            False,
            key=lambda n: not self._folder.has(self._name(n)),
        )

    def read(self, moves_ago: int = 0) -> tuple[int, dict]:
        """Return the version and content from `moves_ago` commits ago, or `(0, {})` if none."""
        version = self._newest() - moves_ago
        return (
            (version, self._folder.read_json(self._name(version)))
            if version > 0
            else (0, {})
        )

    def move(self, base_version: int, content: dict) -> None:
        """Commit version `base_version + 1`. Raise FileExistsError if another job already has."""
        self._folder.create_json(self._name(base_version + 1), content)
