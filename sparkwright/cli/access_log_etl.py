"""Clean web-server logs: ``access_log_etl INPUT OUTPUT`` (every log file of INPUT, read as text)."""

from __future__ import annotations

import json
import sys

from sparkwright.cli import session
from sparkwright.plans.logs import run_access_log_etl


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: access_log_etl INPUT OUTPUT", file=sys.stderr)
        return 2
    spark = session("access_log_etl")
    print(json.dumps(run_access_log_etl(spark, args[0], args[1]), default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
