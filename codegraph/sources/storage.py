"""File systems as tasks reach them: local or network folders, HDFS, S3 and other object stores."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

from pyarrow import fs


def open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path there."""
    scheme = urlparse(uri).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(urlparse(uri).path) if scheme else uri
    # Spark names S3 by the Hadoop client that it goes through.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
