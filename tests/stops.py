"""Fault injection helpers that simulate a job crash during a commit."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from sshsift.sources.commits import CommitLog


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_at(folder_suffix: str, finished: bool = False):
    """Crash after writing the matching commit, keeping its _SUCCESS marker only if `finished`."""
    original_commit = CommitLog.commit

    def commit_and_crash(log, rows, commit_id, **options):
        original_commit(log, rows, commit_id, **options)
        if log.folder(commit_id).endswith(folder_suffix):
            if not finished:
                Path(log.folder(commit_id), "_SUCCESS").unlink()
            raise SimulatedCrash(folder_suffix)

    with patch.object(CommitLog, "commit", commit_and_crash):
        yield
