"""Command-line interface: ``python -m erario <source folder> <lakehouse folder> [step]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from erario.plans.lakehouse import Lakehouse
from erario.session import build_session
from erario.silver.units import UnitMode
from erario.sources.downloads import read_downloads

STEPS = "all bronze profile categories stage star silver gold export superseded".split()
_STEPS_REQUIRING_MODE = ("all", "star", "silver")


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="erario", description="Build the lakehouse or one layer."
    )
    parser.add_argument(
        "source_dir", help="folder with the source tables; it is only read"
    )
    parser.add_argument("root", help="folder of the lakehouse")
    parser.add_argument("step", nargs="?", choices=STEPS, default="all")
    parser.add_argument(
        "--mode",
        choices=list(map(str, UnitMode)),
        help="how to treat units that share a name",
    )
    parser.add_argument(
        "--incremental", action="store_true", help="skip what is up to date"
    )
    parser.add_argument(
        "--clear", action="store_true", help="keep nothing of the earlier layer"
    )
    parser.add_argument(
        "--downloads", help="ingest <source>/<module>.<format> files from here"
    )
    parser.add_argument(
        "--survey-editions",
        action="store_true",
        help="take each landed survey module as an edition with questions of its own",
    )
    args = parser.parse_args(argv)
    if args.step in _STEPS_REQUIRING_MODE and args.mode is None:
        parser.error(f"the step {args.step} needs --mode")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("erario").setLevel(logging.INFO)

    spark = build_session()
    lakehouse = Lakehouse(
        spark, args.source_dir, args.root, survey_editions=args.survey_editions
    )
    downloads = read_downloads(spark, args.downloads) if args.downloads else None
    incremental = args.incremental
    build_options = {"clear": args.clear, "skip_unchanged": incremental}
    steps = {
        "all": lambda: lakehouse.run(
            args.mode, downloads, incremental=incremental, clear=args.clear
        ),
        "bronze": lambda: lakehouse.ingest(downloads, skip_existing=incremental),
        "profile": lambda: lakehouse.profile_all(skip_existing=incremental),
        "categories": lakehouse.update_categories,
        "stage": lambda: lakehouse.build_stage(skip_unchanged=incremental),
        "star": lambda: lakehouse.build_star(args.mode, **build_options),
        "silver": lambda: lakehouse.build_silver(args.mode, **build_options),
        "gold": lambda: lakehouse.build_gold(**build_options),
        "export": lambda: lakehouse.export(clear=args.clear),
        "superseded": lambda: print(*lakehouse.superseded(), sep="\n"),
    }
    steps[args.step]()
