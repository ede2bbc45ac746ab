"""Command line: ``python -m iophase.cli <command> --data DIR --out DIR``.

Commands: ``q1`` to ``q7`` (one question, as a report or interval lines),
``q1a`` to ``q1c`` (busy, idle and solo durations alone),
``report`` (all reports in one file), ``ingest`` (raw lines to the phase table
and a quarantine), ``index`` (build the combination index) and ``analyse`` (all of
that and every answer, from text files). ``ingest --text`` reads ``;``-separated
trace files; ``q7 --index`` reads a stored index.
"""

from __future__ import annotations

import argparse

from iophase.plans import analysis, ingest, report
from iophase.session import build_session
from iophase.sources.text import load_trace_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="iophase")
    parser.add_argument("command", choices=[*report.COMMANDS, "report", "ingest", "index", "analyse"])
    parser.add_argument("--data", help="folder holding <table>.parquet")
    parser.add_argument("--out", required=True, help="output folder (must not exist)")
    parser.add_argument("--ids", default="3,0,2,1", help="four pattern ids for q7")
    parser.add_argument("--index", help="stored combination index that q7 reads")
    parser.add_argument("--text", help="file or folder of raw trace text")
    parser.add_argument("--patterns", help="text file of pattern ids and names that analyse reads")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    other = {"q7": args.index, "ingest": args.text,
             "analyse": args.text and args.patterns}.get(args.command)
    if args.command == "analyse" and not other:
        parser.error("analyse needs --text and --patterns")
    if not (args.data or other):
        parser.error("--data is required")
    spark = build_session(args.master)
    if args.command in report.COMMANDS:
        report.run_question(spark, args.command, args.data, args.out, args.ids, args.index)
    elif args.command == "report":
        report.report_export(spark, args.data, args.out)
    elif args.command == "analyse":
        analysis.analyse_trace(spark, args.text, args.patterns, args.out)
    elif args.text and args.command == "ingest":
        load_trace_files(spark, args.text, f"{args.out}/phases", f"{args.out}/quarantine")
    elif args.command == "ingest":
        ingest.ingest_phase_lines(spark, args.data, f"{args.out}/phases")
        ingest.ingest_rejected_lines(spark, args.data, f"{args.out}/quarantine")
    else:
        from iophase.operators.combinations import build_index
        from iophase.sources import tables
        build_index(tables.phases(spark, args.data), args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
