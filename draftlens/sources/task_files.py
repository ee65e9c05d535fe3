"""Write files directly from executor tasks, for formats that Spark has no writer for."""

from __future__ import annotations

import sys
import uuid

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TaskFolder:
    """An existing directory, opened inside a task by its ``Folder.uri``.

    As with Spark's own writers, a ``file:`` directory must be mounted on every executor.
    """

    def __init__(self, uri: str) -> None:
        scheme, location = uri.split(":", 1)
        if scheme == "file":
            self._files = fs.LocalFileSystem()
            self._root = location
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}:{location}"
            )

    def write(self, name: str, content: bytes) -> None:
        """Write to a temporary file and move it into place once complete, so that task retries are safe."""
        path = f"{self._root}/{name}"
        temp_path = f"{self._root}/_{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path) as file:
            file.write(content)
        self._files.create_dir(path.rpartition("/")[0])
        self._files.move(temp_path, path)
