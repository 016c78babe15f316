"""Fault injection that simulates a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

_CRASH_MESSAGE = "stopped by the test"


@contextmanager
def crash_after(owner: type, method: str) -> Iterator[None]:
    """Patch ``method`` on ``owner`` to raise after it completes, and expect the block to fail."""
    original_method = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original_method(*args, **kwargs)
        raise RuntimeError(_CRASH_MESSAGE)

    with patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match=_CRASH_MESSAGE
    ):
        yield
