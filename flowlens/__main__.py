"""Command line: ``python -m flowlens {analyse,extract,detect} INPUT OUTPUT``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from flowlens.plans import analysis
from flowlens.session import build_session, qualified


def main(arguments: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command; the results' folder is printed at the end."""
    parser = argparse.ArgumentParser(prog="flowlens", description="Find attacks in network captures.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, text in (("analyse", "captures to flows, labels, scores and a recommended model"),
                       ("extract", "captures to one flow CSV file each"),
                       ("detect", "flow CSV files to labels, scores and a recommended model")):
        command = commands.add_parser(name, help=text)
        command.add_argument("input", help="folder to read, with its subfolders")
        command.add_argument("output", help="folder for results; a later run replaces the current ones")
        if name != "extract":
            command.add_argument("--attacks", help=f"attack list (default: INPUT/{analysis.ATTACK_FILE})")
        if name != "detect":
            command.add_argument("--rules", help=f"application rules (default: INPUT/{analysis.RULE_FILE})")
    given = vars(parser.parse_args(arguments))
    run = {"analyse": analysis.run_analysis, "extract": analysis.run_capture_extraction,
           "detect": analysis.run_flow_analysis}[given.pop("command")]
    spark = spark or build_session()
    source, out = (qualified(spark, given.pop(folder)) for folder in ("input", "output"))
    run(spark, source, out, **given)
    print(analysis.current_run(out))


if __name__ == "__main__":
    main()
