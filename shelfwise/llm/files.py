"""Writing binary files from tasks into a folder that the cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_once(folder: str, name: str, content: bytes) -> None:
    """Put a file in place whole: it is written aside, then renamed.

    A task that runs again after a lost executor, or twice at once, writes the
    same bytes under the same name, so readers never see a partial file.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    aside = f"{root}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(aside) as out:
        out.write(content)
    store.move(aside, f"{root}/{name}")


def read_file(folder: str, name: str) -> bytes:
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/{name}") as f:
        return f.read()
