"""File metadata operations using the Hadoop FileSystem API, so paths can be any URI that Spark can read."""

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

# Object store calls are slow but independent, so they run concurrently.
METADATA_THREADS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wraps the Hadoop file system for `location`. Names starting with `_` or `.` are hidden, as in Spark."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def describe(self, uri: str) -> tuple[str, int, int]:
        """Return the URI, size in bytes and modification time in milliseconds of a file from `inputFiles`."""
        status = self._fs.getFileStatus(self._path(self._jvm.java.net.URI(uri)))
        return (
            self.uri(status.getPath().toString()),
            status.getLen(),
            status.getModificationTime(),
        )

    def size(self, uri: str) -> int:
        return self.describe(uri)[1]

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the path in the URI format that Spark uses for `_metadata.file_path`."""
        return self._path(self.absolute(path)).toUri().toString()

    def file_names(self, directory: str) -> list[str]:
        """List the names of non-hidden files directly in `directory`; empty if it does not exist."""
        return sorted(
            name
            for name, status in self._children(directory).items()
            if status.isFile()
        )

    def subfolders(self, directory: str) -> list[str]:
        """List the names of non-hidden subdirectories directly in `directory`; empty if it does not exist."""
        return sorted(
            name
            for name, status in self._children(directory).items()
            if status.isDirectory()
        )

    def read_json(self, path: str) -> dict | None:
        """Read a small JSON object, or return None if the file is missing or only partially written."""
        if not self.exists(path):
            return None
        with closing(self._fs.open(self._path(path))) as stream:
            try:
                return json.loads(stream.readAllBytes())
            except json.JSONDecodeError:
                return None

    def write_text(self, path: str, text: str = "") -> None:
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory to a path that does not exist yet."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        self._rename(source, target)

    def swap_in(self, source: str, target: str, backup: str) -> None:
        """Move `target` to `backup`, which is retained, and replace it with `source` if that exists.

        Idempotent: retrying completes an interrupted call and is a no-op after a completed one.
        """
        if not self.exists(backup):
            self.make_folder(target)
            self.move(target, backup)
        if self.exists(source):
            self.move(source, target)

    def merge_into(self, source: str, target: str) -> None:
        """Move the files under `source` to the same relative paths under `target`.

        Nothing is overwritten: files that already exist in `target` are skipped. Retrying an
        interrupted call therefore completes it.
        """

        def merge_directory(relative_dir: str) -> list[str]:
            common_dirs = []
            for name, status in self._children(source + relative_dir).items():
                entry = f"{relative_dir}/{name}"
                if not self.exists(target + entry):
                    self._rename(source + entry, target + entry)
                elif status.isDirectory():
                    common_dirs.append(entry)
            return common_dirs

        self._fs.mkdirs(self._path(target))
        pending_dirs = [""]
        with ThreadPoolExecutor(METADATA_THREADS) as pool:
            while pending_dirs:
                pending_dirs = [
                    entry
                    for subdirs in pool.map(merge_directory, pending_dirs)
                    for entry in subdirs
                ]

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Create a uniquely named directory under `parent`."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(path))
        return OwnFolder(path, self._fs, self._path(path))

    def _rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def _children(self, directory: str) -> dict:
        if not self.exists(directory):
            return {}
        entries = (
            (status.getPath().getName(), status)
            for status in self._fs.listStatus(self._path(directory))
        )
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }


class OwnFolder:
    """A directory created by this run. It is the only kind of path the library can delete."""

    def __init__(self, path: str, fs, handle):
        self.path = path
        self._fs = fs
        self._handle = handle

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._handle)
