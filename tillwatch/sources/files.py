"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Files:
    """Wrapper around the Hadoop file system that contains `base_path`."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(str(base_path)).getFileSystem(hadoop_conf)

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List the sorted names in `directory` matching `pattern`; empty if it does not exist."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return sorted(status.getPath().getName() for status in statuses or [])

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of `path`, as required by non-Hadoop libraries."""
        qualified_uri = self._system.makeQualified(self._path(path)).toUri()
        return f"{qualified_uri.getScheme()}://{qualified_uri.getRawAuthority() or ''}{qualified_uri.getRawPath()}"

    def uri_path(self, path: str) -> str:
        """Return the absolute, percent-encoded path, as it appears in `_metadata.file_path`."""
        return self._system.makeQualified(self._path(path)).toUri().getRawPath()

    def first_lines(self, path: str, n_lines: int) -> list[str]:
        """Read up to the first `n_lines` lines of a UTF-8 file, preserving line endings."""
        stream = self._system.open(self._path(path))
        lines: list[str] = []
        with closing(self._jvm.java.util.Scanner(stream, "UTF-8")) as scanner:
            scanner.useDelimiter(r"(?<=\n)|(?<=\r)(?=[^\n])")
            while len(lines) < n_lines and scanner.hasNext():
                lines.append(scanner.next())
        return lines

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new temporary directory under `parent_dir` and delete it on exit."""
        temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)

    def create(self, path: str, text: str) -> None:
        """Create a file atomically. Raise `FileExistsError` if `path` already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another run.")
