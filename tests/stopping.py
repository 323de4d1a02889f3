"""Fault injection: fail a job after it writes its data files but before it commits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from headroom.sources.folders import Folder


@contextmanager
def stopped_before_commit(table: str, version: int) -> Iterator[None]:
    """Fail the enclosed job just before it commits the given version of the table."""
    original_rename = Folder.rename

    def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
        if folder.path.endswith(table) and new_name.endswith(f"{version:010d}.json"):
            raise RuntimeError("stopped by the test")
        original_rename(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "rename", rename_or_fail)
        yield
