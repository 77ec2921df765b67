"""Command-line parsing of the scheduled jobs."""

import pytest

from estately.cli import _parser


def test_daily_arguments():
    args = _parser().parse_args(["daily", "--kind", "plots", "--data", "/d", "--date", "2026-03-02", "--tombstones"])
    assert (args.job, args.kind, args.data, args.date, args.tombstones, args.allow_empty) == \
        ("daily", "plots", "/d", "2026-03-02", True, False)


def test_unknown_kind_is_refused():
    with pytest.raises(SystemExit):
        _parser().parse_args(["daily", "--kind", "houses", "--data", "/d", "--date", "2026-03-02"])


def test_deals_defaults():
    args = _parser().parse_args(["--master", "local[2]", "deals", "--data", "/d"])
    assert (args.master, args.top) == ("local[2]", 20)
