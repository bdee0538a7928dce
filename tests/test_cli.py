"""The command-line runner: job lookup and argument decoding."""

from __future__ import annotations

import pytest

from cinemetrics.__main__ import parse_params


def test_parameters_are_decoded():
    params = parse_params(["--n", "20", "--users", "[1, 2]", "--genre", "Sci-Fi", "--user-a", "7"])
    assert params == {"n": 20, "users": [1, 2], "genre": "Sci-Fi", "user_a": 7}
    with pytest.raises(SystemExit):
        parse_params(["--n"])
