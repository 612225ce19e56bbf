"""Write files of a job's own format from Spark tasks to the shared folder.

A file is written under a hidden name and then moved, so readers never see half
a file, and a task that runs again replaces its own file with the same bytes.
"""

from __future__ import annotations

import posixpath
import re
import uuid

from pyarrow import fs


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def make_folder(folder: str) -> None:
    """Create a folder, so that it can be read even if no file is written into it."""
    system, path = _place(folder)
    system.create_dir(path, recursive=True)


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write one file into ``folder``, a URI of any file system that Arrow knows."""
    system, path = _place(folder)
    system.create_dir(path, recursive=True)
    hidden = posixpath.join(path, f".{name}-{uuid.uuid4().hex}")
    with system.open_output_stream(hidden) as out:
        out.write(content)
    system.move(hidden, posixpath.join(path, name))


def open_file(folder: str, name: str):
    """A file of ``folder`` for reading at any place."""
    system, path = _place(folder)
    return system.open_input_file(posixpath.join(path, name))
