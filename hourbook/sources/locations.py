"""Access to shared storage from executor tasks."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark location, which is not percent-encoded, to a PyArrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):(//[^/]*)?)?(.*)", location
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}:{authority or '//'}{quote(path)}")
