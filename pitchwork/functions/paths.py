"""Detect and remove machine-specific paths using string operations only, with no file system access."""

import posixpath
import re

# Matches a drive letter and a separator, or one or two separators followed by the start of a name.
ABSOLUTE_PATH = r"\A(?:[A-Za-z]:[\\/]|[\\/]{1,2}[^\\/\p{IsWhite_Space}])"

# Captures the optional scheme, the optional host and the path.
_URI_PATTERN = re.compile(
    r"(?:([A-Za-z][\w+.-]*):(?://([^/]*))?(?=/|\Z))?(.*)", re.DOTALL
)


def is_absolute_path(text: str) -> str:
    return f"({text} RLIKE r'{ABSOLUTE_PATH}')"


def normalized_segments(path: str) -> str:
    """Split a path into segments, dropping empty ones and resolving ``.`` and ``..``."""
    return f"""aggregate(split({path}, '/'), cast(array() AS array<string>), (kept, segment) -> CASE
        WHEN segment IN ('', '.') THEN kept
        WHEN segment = '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
        ELSE array_append(kept, segment) END)"""


def to_portable_path(path: str, project_root: str) -> str:
    """Make an absolute path or URI relative to ``project_root``, or return its basename if it is outside the root."""
    (*filesystem, fs_path), (*root_filesystem, root_path) = (
        _URI_PATTERN.match(uri).groups("") for uri in (path, project_root)
    )
    relative_path = posixpath.relpath(f"/{fs_path}", f"/{root_path}")
    is_under_root = (
        filesystem == root_filesystem and relative_path.split("/")[0] != ".."
    )
    return (
        relative_path
        if is_under_root
        else posixpath.basename(posixpath.normpath(f"/{fs_path}"))
    )
