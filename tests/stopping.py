"""Fault injection helper that fails a job at a chosen commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillframe.sources import files


@contextmanager
def stop_at_commit(
    path_part: str, occurrence: int = 1, committed: bool = False
) -> Iterator[None]:
    """Fail the enclosed job just before its n-th commit to a matching path, or just after it if `committed` is set."""
    original_create_text = files.create_text
    matched_paths = []

    def create_text_or_fail(spark, path, text):
        matched_paths.extend([path] if path_part in path else [])
        should_fail = matched_paths[occurrence - 1 : occurrence] == [path]
        if committed or not should_fail:
            original_create_text(spark, path, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
