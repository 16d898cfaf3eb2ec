"""List, and unless dry-running drop, the latest date partitions of a catalog table.

``purge --table DB.TABLE --today YYYY-MM-DD -l LOOKBACK [--no-dry-run]``
"""

from __future__ import annotations

import argparse

from sparkwright.cli import session
from sparkwright.sources.partitions import purge_latest_days


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="purge")
    p.add_argument("--table", required=True)
    p.add_argument("--today", required=True)
    p.add_argument("-l", "--lookback", type=int, required=True)
    p.add_argument("--dry-run", dest="dry_run", action="store_true", default=True)
    p.add_argument("--no-dry-run", dest="dry_run", action="store_false")
    a = p.parse_args(argv)
    spark = session("purge")
    for row in purge_latest_days(spark, a.table, "key_date", a.today, a.lookback, a.dry_run).collect():
        print(row.key_date, row.n_rows, "dropped" if not a.dry_run else "would drop")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
