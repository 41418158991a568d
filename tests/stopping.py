"""Fault injection for crashing a job at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pesoledger.sources.files import HadoopFileSystem


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping(after_commits: int) -> Iterator[None]:
    """Crash the job right after ``after_commits`` table commits, or just before the first if 0."""
    original_create_json = HadoopFileSystem.create_json
    committed_paths = []

    def create_json_with_crash(fs: HadoopFileSystem, path: str, record: dict) -> None:
        if len(committed_paths) < after_commits:
            original_create_json(fs, path, record)
            committed_paths.append(path)
        if len(committed_paths) == after_commits:
            raise SimulatedCrash

    with patch.object(HadoopFileSystem, "create_json", create_json_with_crash):
        yield
