"""Files in a folder that all executors share, written so that a repeated or lost task does no harm."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from grist.session import ensure_checkpoint_dir


class Folder:
    """A folder named by a URI (``file:``, ``hdfs:``, ``s3:``...) or an absolute path."""

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")

    def _at(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))

    def write(self, name: str, data: bytes) -> None:
        """Write under a temporary name, then rename, so that a reader never sees part of a file."""
        files, path = self._at()
        files.create_dir(path, recursive=True)
        temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
        with files.open_output_stream(temporary) as out:
            out.write(data)
        files.move(temporary, f"{path}/{name}")

    def open(self, name: str):
        files, path = self._at()
        return files.open_input_file(f"{path}/{name}")

    def remove(self) -> None:
        files, path = self._at()
        files.delete_dir(path)


def new_folder(spark: SparkSession, purpose: str) -> Folder:
    """A folder of a new name below the session's shared checkpoint folder."""
    return Folder(f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}")
