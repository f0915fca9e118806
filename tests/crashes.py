"""Fault injection that simulates a job crashing as it commits a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from claimlake.sources.folders import Folder


@contextmanager
def crashing_at(path_part: str, once_published: bool = False) -> Iterator[None]:
    """Inject a crash when publishing to a path containing `path_part`, and assert that the block raises.

    The crash occurs just before the move, or just after it if `once_published` is true.
    """
    original_move_to = Folder.move_to

    def move_with_failure(staging: Folder, target: Folder) -> None:
        if once_published or path_part not in target.path:
            original_move_to(staging, target)
        if path_part in target.path:
            raise OSError("made-up crash")

    with patch.object(Folder, "move_to", move_with_failure), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield
