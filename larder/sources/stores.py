"""File systems for tasks that read or write files themselves."""

from __future__ import annotations

from pyarrow import fs


def arrow_uri(folder: str) -> str:
    """A folder's address as pyarrow writes it: Spark's ``s3a`` and ``s3n`` are its ``s3``."""
    scheme, separator, rest = folder.partition("://")
    return f"s3{separator}{rest}" if separator and scheme in ("s3a", "s3n") else folder


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(arrow_uri(path)) if "://" in path else (fs.LocalFileSystem(), path)
