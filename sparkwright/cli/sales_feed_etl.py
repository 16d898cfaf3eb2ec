"""Parse branch sales files: ``sales_feed_etl INPUT CITIES OUTPUT``.

INPUT is a folder of CSV files; CITIES a region-to-city table (Parquet or CSV with a header).
"""

from __future__ import annotations

import json
import sys

from sparkwright.cli import session
from sparkwright.plans.sales import run_sales_feed_etl


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print("usage: sales_feed_etl INPUT CITIES OUTPUT", file=sys.stderr)
        return 2
    spark = session("sales_feed_etl")
    print(json.dumps(run_sales_feed_etl(spark, *args), default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
