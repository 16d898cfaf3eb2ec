"""Reconcile two text extracts: ``reconcile PRIMARY SECONDARY RUN_DATE OUTPUT``.

Prints the counts; publishes the primary lines missing from the secondary as
one dated report, and a manifest of the input files with sizes and line counts.
"""

from __future__ import annotations

import json
import sys

from sparkwright.cli import session
from sparkwright.plans.extracts import run_reconciliation


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 4:
        print("usage: reconcile PRIMARY SECONDARY RUN_DATE OUTPUT", file=sys.stderr)
        return 2
    primary, secondary, run_date, output = args
    spark = session("reconcile")
    result = run_reconciliation(spark, primary, secondary, run_date, output)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
