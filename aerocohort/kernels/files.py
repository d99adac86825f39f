"""Write files directly from tasks when Spark's built-in writers are unsuitable."""

import posixpath
import uuid
from urllib.parse import quote

from pyarrow import fs

# Suffix of temporary files that are still being written.
TEMP_SUFFIX = ".draft"


class FolderWriter:
    """Write files under a directory on any Arrow filesystem. The URI must not be percent-encoded."""

    def __init__(self, folder_uri: str) -> None:
        encoded_uri = quote(folder_uri.replace("s3a://", "s3://", 1), safe=":/@")
        self._system, self._root = fs.FileSystem.from_uri(encoded_uri)

    def put(self, relative_path: str, content: bytes) -> None:
        """Write to a hidden temp file and rename it, so a failed task leaves no partial output."""
        target_path = posixpath.join(self._root, relative_path)
        parent_dir = posixpath.dirname(target_path)
        temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}{TEMP_SUFFIX}")
        self._system.create_dir(parent_dir)
        with self._system.open_output_stream(temp_path) as stream:
            stream.write(content)
        self._system.move(temp_path, target_path)
