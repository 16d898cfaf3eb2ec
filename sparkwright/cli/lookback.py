"""Read a look-back window of a date-keyed feed.

``lookback --input ROOT --output DIR -d PROCESS_DATE -l LOOKBACK``: rows whose
yyyyMMdd date lies in [process_date - 2 - |lookback|, process_date - 2].
"""

from __future__ import annotations

import argparse

from sparkwright.cli import session
from sparkwright.plans.shop import lookback_window_read
from sparkwright.sources import sinks


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="lookback")
    p.add_argument("-d", "--process-date", required=True)
    p.add_argument("-l", "--lookback", type=int, required=True)
    p.add_argument("--input", required=True, help="folder of Parquet tables holding shop_sessions")
    p.add_argument("--output", required=True)
    a = p.parse_args(argv)
    spark = session("lookback")
    print(sinks.write_parquet(lookback_window_read(spark, a.input, a.process_date, a.lookback), a.output))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
