"""Fault injection helper that fails a job at a specific function call."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_at(
    owner: object, function: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject an error before (or ``after``) the given call to ``owner.function`` and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, function, inject_failure)
        yield
