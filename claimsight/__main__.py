"""Command line: ``python -m claimsight RUN DATA_DIR OUT_DIR [--master URL]``.

RUN is one of the delivery runs in :mod:`claimsight.plans.runs`
(consolidation, report, ranking, latest_year, quarantine).
"""

from __future__ import annotations

import argparse
import json

from claimsight.plans.runs import RUNS
from claimsight.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="claimsight")
    parser.add_argument("run", choices=sorted(RUNS))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args()
    spark = build_session(args.master)
    print(json.dumps(RUNS[args.run](spark, args.data_dir, args.out_dir), indent=2))


if __name__ == "__main__":
    main()
