"""Small-file operations that the DataFrame API lacks, for any Hadoop file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for directories and small text files, using the session config."""

    def __init__(self, spark: SparkSession):
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted, non-hidden entry names, or [] if it doesn't exist."""
        fs, path = self._open(directory)
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._open(location)
        return fs.getContentSummary(path).getLength()

    def read_text(self, file: str) -> str:
        fs, path = self._open(file)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, file: str, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        fs, path = self._open(file)
        temp_path = self._hadoop.Path(path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        no_overwrite_options = self._gateway.new_array(self._hadoop.Options.Rename, 0)
        file_context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._conf)
        try:
            file_context.rename(temp_path, path, no_overwrite_options)
        except Py4JJavaError as error:
            if fs.exists(path):
                raise FileExistsError(file) from error
            raise

    def create_folder(self, directory: str) -> str:
        """Create a directory if it doesn't exist and return its fully qualified path."""
        fs, path = self._open(directory)
        fs.mkdirs(path)
        return self.full_name(directory)

    def full_name(self, location: str) -> str:
        """Return the fully qualified path of a location, including the file system scheme."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toString()

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only on directories created by this run."""
        fs, path = self._open(directory)
        fs.delete(path, True)

    def _open(self, location: str):
        path = self._hadoop.Path(location)
        return path.getFileSystem(self._conf), path
