"""Command line: ``python -m linewise <job> <tables_dir> <output>``.

Jobs:

* ``concatenate``  rebuild every joinable fragment set under ``output``
  (``sets/set_id=<id>/`` text, ``rejected/`` parquet with the line counts);
* ``concatenate-logs``  the same from a folder of ``12_a.log``, ``12_b.log``
  and ``12_c.log`` files in place of the tables;
* ``report``       write the per-minute chat report table to ``output``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linewise.plans import fragments, report
from linewise.sources import tables


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job; a session passed in is used and left running."""
    parser = argparse.ArgumentParser(prog="linewise")
    parser.add_argument("job", choices=["concatenate", "concatenate-logs", "report"])
    parser.add_argument("tables_dir", help="folder holding the parquet tables, or the log files")
    parser.add_argument("output", help="output root (must not exist)")
    args = parser.parse_args(argv)
    own_session = spark is None
    if own_session:
        spark = SparkSession.builder.appName(f"linewise-{args.job}").getOrCreate()
    if args.job != "report":
        if args.job == "concatenate":
            frags = tables.frag_lines(spark, args.tables_dir)
        else:
            frags = fragments.read_named_fragments(spark, args.tables_dir, strip_cr=False)
        result = fragments.concatenate_sets(frags, args.output)
        for row in result.rejected.groupBy("status").count().collect():
            print(f"rejected sets ({row['status']}): {row['count']}, listed under {args.output}/{fragments.REJECTED_FOLDER}")
    else:
        report.chat_report(spark, args.tables_dir, args.output)
    if own_session:
        spark.stop()


if __name__ == "__main__":
    main()
