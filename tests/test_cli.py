"""The command line lists every job."""

from __future__ import annotations

from callsight.__main__ import main
from callsight.plans.registry import JOBS


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == sorted(JOBS) and "agent_activity" in printed
