"""Run a predefined corpus query on a data directory, and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quoteloom.llm.queries import QUERIES
from quoteloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="quoteloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="a folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
