"""Count word and punctuation tokens: ``word_count MASTER INPUT OUTPUT``.

INPUT is a Parquet table with a ``text`` column or a folder of text files;
OUTPUT receives one line per token: the token, a space, a tab and the count.
"""

from __future__ import annotations

import sys

from sparkwright.cli import session
from sparkwright.plans.text import run_word_count


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print("usage: word_count MASTER INPUT OUTPUT", file=sys.stderr)
        return 2
    master, source, target = args
    spark = session("word_count", master)
    print(run_word_count(spark, source, target))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
