"""Fault injection for simulating job failures during a commit."""

from contextlib import contextmanager

import pytest

from orderwire.sources.files import HadoopPath


@contextmanager
def stopped_at_commit(number: int, published: bool = False):
    """Inject a failure at commit ``number`` and assert that the block raises it.

    The failure occurs once the tables are written: just before the manifest is published,
    or just after if ``published`` is true.
    """
    original_publish = HadoopPath.publish_text

    def publish_or_fail(path, text):
        should_fail = int(path.path.getName().removesuffix(".json")) == number
        if published or not should_fail:
            original_publish(path, text)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(HadoopPath, "publish_text", publish_or_fail)
        yield
