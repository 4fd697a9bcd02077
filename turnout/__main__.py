"""Run a job of the reminder service: ``python -m turnout settings.json``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from turnout.plans.modes import JOBS, run
from turnout.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its result as a JSON line and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="turnout", description=__doc__, argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "settings_path",
        help="JSON settings file, on any file system that Spark can read",
    )
    parser.add_argument("--mode", help=f"one of {', '.join(JOBS)}")
    parser.add_argument("--environment", help="which of the file's environments to use")
    parser.add_argument(
        "--run-date", help="yyyy-mm-dd; today unless the file says otherwise"
    )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("turnout").setLevel(logging.INFO)
    mode, result = run(start_session(), **options)
    print(json.dumps({"mode": mode, **asdict(result)}))
    return 2 if result.status == "unknown_mode" else 0


if __name__ == "__main__":
    sys.exit(main())
