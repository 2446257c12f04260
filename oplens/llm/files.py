"""Files in shared storage, written and read by Python tasks.

Paths are URIs as Spark takes them (``file:``, ``hdfs:``, ``s3:``) or plain local paths.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://")
                                  else path)


@contextmanager
def new_file(path: str) -> Iterator[NativeFile]:
    """Write a file that appears under its name only when it is complete.

    A task that runs twice writes the same file twice; the later one replaces the earlier.
    """
    store, name = located(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, name)
