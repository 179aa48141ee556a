"""File and directory operations using the Hadoop FileSystem API, so they work on any path Spark can read."""

import uuid

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A path on a local, HDFS or object-store file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the location is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """The names in this folder; none if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create this directory if it does not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create {self.qualified()}")

    def publish_as(self, target: "Location") -> None:
        """Atomically rename this file to ``target``, overwriting any existing file."""
        self._fs.mkdirs(target._path.getParent())
        options = SparkContext._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path, target._path, options)

    def rename_to(self, target: "Location") -> None:
        """Rename this directory to ``target``, which must not exist."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.qualified()} to {target.qualified()}")


class TemporaryFolder(Location):
    """A randomly named directory, created on construction and deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, hidden: bool = False) -> None:
        self.path = f"{parent.rstrip('/')}/{'_' * hidden}radiofleet-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
