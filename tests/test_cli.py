"""Tests for the CLI and its exit codes."""

from __future__ import annotations

import pytest

from shelfcast.cli import COMMANDS, main


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "output" in capsys.readouterr().out


def test_missing_table_is_reported_without_stack_trace(spark, tmp_path, capsys):
    assert main(["train", str(tmp_path), f"{tmp_path}/out"]) == 2
    assert capsys.readouterr().err.startswith("error: table demand_history is absent")
