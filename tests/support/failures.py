"""Fault injection helpers for failing a job at a chosen step or forcing task retries."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch `method` to raise instead of running on call number `call`, and assert that the block raises that error."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(_MESSAGE)
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail the first attempt of each task after it has yielded all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(_MESSAGE)

    return df.mapInArrow(yield_then_fail, df.schema)
