"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage. No operation overwrites existing files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._at()).toString()

    def create(self, subfolder: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._fs.mkdirs(self._at(subfolder))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._fs.listStatus(self._at(subfolder))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def remove(self, name: str = "") -> None:
        """Recursively delete an entry or the whole folder. Use only on data the caller wrote in this run."""
        self._fs.delete(self._at(name), True)

    def size(self) -> int:
        """Return the total size in bytes, including subfolders."""
        return self._fs.getContentSummary(self._at()).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subfolder to its final name, which must not already exist."""
        if self.has(name) or not self._fs.rename(self._at(temp_name), self._at(name)):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}: the name is taken"
            )
