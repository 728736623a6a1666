"""Fault injection for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopped_after(owner: object, method: str, call: int = 1) -> Iterator[None]:
    """Patch the method to raise right after its nth call completes, and assert that the block fails with that error."""
    original = getattr(owner, method)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise RuntimeError("simulated stop")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, failing_wrapper)
        yield
