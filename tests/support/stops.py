"""Fault injection for failing a job immediately before or after a commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyard.storage import Folder


@contextmanager
def stopped(failure_point: str) -> Iterator[None]:
    """Inject a failure 'before' or 'after' the block's first commit, once all data is written."""
    original_create_text = Folder.create_text

    def inject_failure(folder: Folder, name: str, text: str) -> None:
        if failure_point == "after":
            original_create_text(folder, name, text)
        raise ConnectionError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(Folder, "create_text", inject_failure)
        yield
