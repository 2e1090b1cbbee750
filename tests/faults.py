"""Fault injection helpers for testing job recovery after a restart."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def inject_crash(
    owner: object, function: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Crash just before or after the nth call to a function, and assert that the block fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("killed on purpose")

    # Match on the message because streaming queries wrap the error in their own exception type.
    with patch.object(owner, function, crash_on_nth_call), pytest.raises(
        Exception, match="killed on purpose"
    ):
        yield


def corrupt_data_files(*directories: str) -> None:
    """Overwrite data files with invalid content so that any job reading them fails."""
    for directory in directories:
        files = list(Path(directory).rglob("part-*"))
        assert files, f"{directory} holds nothing to spoil"
        for path in files:
            path.write_bytes(b"spoiled on purpose")
