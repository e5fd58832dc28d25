"""Fault injection helpers that simulate a node failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from unittest.mock import patch

import pytest

from depotlake.sources import storage


@contextmanager
def stop_at_move(number: int) -> Iterator[None]:
    """Fail ``move_files`` call ``number`` (zero-based) after moving half its files, and expect the block to raise.

    Each table commit makes four calls: for its manifest, the new files, the old files and the manifest again.
    Moves before the first manifest go to staging directories and are not counted.
    """
    original_move_files = storage.move_files
    recorded_moves = []

    def move_or_fail(spark, targets) -> None:
        if recorded_moves or any("/pending/" in target for target in targets.values()):
            recorded_moves.append(targets)
        if len(recorded_moves) != number + 1:
            return original_move_files(spark, targets)
        original_move_files(spark, dict(islice(targets.items(), len(targets) // 2)))
        raise OSError("stopped by the test")

    with patch.object(storage, "move_files", move_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
