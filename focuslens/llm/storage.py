"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs


def storage_uri(uri: str) -> str:
    """The address as Arrow writes it; Spark names the same stores s3a or s3n."""
    return re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri))


def _located(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(storage_uri(uri))


@contextmanager
def new_file(uri: str) -> Iterator:
    """A stream whose bytes appear under ``uri`` once complete. Tasks that run
    twice write equal bytes under names of their own, and the last one stays."""
    fs, path = _located(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    own = f"{path}.{os.urandom(6).hex()}"
    with fs.open_output_stream(own) as out:
        yield out
    fs.move(own, path)


@contextmanager
def open_file(uri: str) -> Iterator:
    """A seekable input stream."""
    fs, path = _located(uri)
    with fs.open_input_file(path) as source:
        yield source
