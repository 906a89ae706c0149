"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system, resolved from its path. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of a file or subfolder."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subfolder, skipping hidden and marker files as Spark's readers do."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a fully written file or folder, raising FileExistsError if ``new_name`` already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")
