"""Open files from tasks by the same paths that Spark reads."""

from __future__ import annotations

import os

from pyarrow import fs

#: Spark's names of stores, and those that PyArrow has for them.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "abfss": "abfss", "wasbs": "abfss", "dbfs": "file"}


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "dbfs":
        return fs.LocalFileSystem(), "/dbfs/" + rest.lstrip("/")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:/{rest}")
