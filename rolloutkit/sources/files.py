"""Files that tasks open themselves."""

from __future__ import annotations

import os

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a file or folder given as a path or a URI (`file:/x` too)."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[len('file:'):]}"
    files, path = fs.FileSystem.from_uri(uri if "://" in uri else os.path.abspath(uri))
    return files, path.rstrip("/")
