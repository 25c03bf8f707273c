"""Fault injection helpers that simulate a job crashing between writes."""

import itertools
from contextlib import contextmanager, suppress

import pytest
from pyspark.sql import DataFrameWriter

from snapmart.sources.files import Records


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_after(writes, root):
    """Allow `writes` table or record writes under `root`, then raise SimulatedCrash on the rest.

    Yields the list of paths that were written.
    """
    write_counter = itertools.count()
    written_paths = []
    original_parquet = DataFrameWriter.parquet
    original_add = Records.add

    def record_write_or_crash(path):
        if path.startswith(root):
            if next(write_counter) >= writes:
                raise SimulatedCrash(path)
            written_paths.append(path)

    def patched_parquet(writer, path, **options):
        record_write_or_crash(path)
        original_parquet(writer, path, **options)

    def patched_add(records, name, content):
        record_write_or_crash(records.folder)
        original_add(records, name, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", patched_parquet)
        patch.setattr(Records, "add", patched_add)
        yield written_paths


def run_with_injected_crashes(job, root):
    """Retry `job` until it completes, allowing one more write on each attempt.

    The write limit resets after an attempt records progress in a ledger, because the next attempt
    skips completed work. Returns the job's result and the number of crashes.
    """
    max_writes = 0
    for num_crashes in itertools.count():
        with stopping_after(max_writes, root) as written_paths, suppress(
            SimulatedCrash
        ):
            return job(), num_crashes
        max_writes = (
            1 if any("/ledgers/" in path for path in written_paths) else max_writes + 1
        )
