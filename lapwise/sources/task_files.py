"""File access for Python workers. Uses Arrow, since Hadoop's file systems are only available in the JVM.

Arrow supports mounted disks, the common object stores and, if the executors have ``libhdfs``, HDFS.
"""

import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents, where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_local_path(path: str) -> str | None:
    """Convert a fully qualified Hadoop path to a local path, or return None if it is not on a mounted file system."""
    return (
        "/" + path.removeprefix("file:").lstrip("/")
        if path.startswith("file:")
        else None
    )


def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    if local_path := to_local_path(path):
        return fs.LocalFileSystem(), local_path
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def is_reachable(path: str) -> bool:
    """Return whether the path exists and is accessible to this process, which may lack a library or credentials."""
    try:
        file_system, resolved_path = resolve_path(path)
        return file_system.get_file_info(resolved_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, resolved_path = resolve_path(path)
    return file_system.open_input_file(resolved_path)


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, even if two task attempts write it concurrently."""
    file_system, resolved_path = resolve_path(path)
    temp_path = f"{resolved_path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, resolved_path)
