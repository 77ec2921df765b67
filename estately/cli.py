"""Command line for the scheduled jobs.

    python -m estately daily --kind apartments --data /data/listings --date 2026-03-02
    python -m estately ingest --data /data/listings
    python -m estately replay --data /data/listings
    python -m estately fold --data /data/landing
    python -m estately deals --data /data/listings --top 20

The same module works as a ``spark-submit`` script. Tables written by the jobs go under
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from estately.plans.presets import APARTMENTS, PLOTS
from estately.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="estately", description="Run listing analytics jobs on Spark.")
    p.add_argument("--master", default=None, help="Spark master (default: as configured)")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    sub = p.add_subparsers(dest="job", required=True)
    d = sub.add_parser("daily", help="one day's dimension, price history and summary history")
    d.add_argument("--kind", choices=["apartments", "plots"], required=True)
    d.add_argument("--data", required=True)
    d.add_argument("--date", required=True)
    d.add_argument("--tombstones", action="store_true", help="open an all-NULL version for vanished listings")
    d.add_argument("--allow-empty", action="store_true", help="accept an empty snapshot (closes every version)")
    i = sub.add_parser("ingest", help="land raw feed pages as typed rows, quarantine bad pages")
    i.add_argument("--data", required=True)
    i.add_argument("--out", default=None)
    r = sub.add_parser("replay", help="continue the kept price history day by day (resumable)")
    r.add_argument("--data", required=True)
    f = sub.add_parser("fold", help="fold landed apartment snapshots into the price history")
    f.add_argument("--data", required=True)
    f.add_argument("--final", action="store_true", help="also merge the newest date")
    k = sub.add_parser("deals", help="rank listings by asking price against prediction")
    k.add_argument("--data", required=True)
    k.add_argument("--top", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("estately-" + args.job, master=args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job == "daily":
        from estately.plans.daily import run_daily
        preset = APARTMENTS if args.kind == "apartments" else PLOTS
        run_daily(spark, args.data, preset, args.date, emit_tombstones=args.tombstones,
                  allow_empty=args.allow_empty).show(truncate=False)
    elif args.job == "ingest":
        from estately.plans.feed import feed_ingest
        landed = feed_ingest(spark, args.data, landing_root=args.out)
        landed.groupBy("kind", "snapshot_date").count().orderBy("kind", "snapshot_date").show(100)
    elif args.job == "replay":
        from estately.plans.history import history_replay
        history_replay(spark, args.data).groupBy("is_current").count().show()
    elif args.job == "fold":
        from estately.plans.incremental import incremental_snapshots
        incremental_snapshots(spark, args.data, final=args.final).groupBy("is_current").count().show()
    elif args.job == "deals":
        from estately.plans.deals import deal_ranking
        deal_ranking(spark, args.data).filter(f"rank <= {int(args.top)}").orderBy("rank").show(args.top, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
