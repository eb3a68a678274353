"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory path with an interface similar to `pathlib.Path`."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path)

    @classmethod
    def of_checkpoint(cls, checkpointed_df: DataFrame) -> "Location":
        """Return the directory that `DataFrame.checkpoint` wrote for this specific DataFrame."""
        return cls(
            checkpointed_df.sparkSession,
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._text.rstrip("/").rpartition("/")[2]

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @property
    def _system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, with the scheme and authority that Spark would use."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, or [] if the directory is missing. They are fetched from the JVM as one string."""
        if not self.is_folder():
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches the glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def claim(self) -> bool:
        """Create an empty file if none exists, and return whether this call created it."""
        return self._system.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_file = Location(self.spark, f"{self}.draft")
        stream = self._system.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "Location") -> None:
        """Move to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
