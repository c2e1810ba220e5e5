"""Fault injection: fail a job at a chosen point to simulate a cluster failure."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from shelfwatch.sources.tables import StagedWrite


@contextmanager
def stopped_before_writing(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after the table's files are staged, before its pointer update."""
    original_commit = StagedWrite.commit

    def failing_commit(staged_write, follows=None):
        if staged_write.days and staged_write.table.name == table_name:
            raise RuntimeError("stopped for the test")
        original_commit(staged_write, follows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StagedWrite, "commit", failing_commit)
        with pytest.raises(Exception, match="stopped for the test"):
            yield
