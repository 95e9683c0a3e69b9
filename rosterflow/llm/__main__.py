"""``python -m rosterflow.llm PLAN --data FOLDER --result FOLDER``"""

import argparse
from collections.abc import Sequence

from rosterflow.llm.plans import PLANS
from rosterflow.session import get_spark_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one plan over a corpus, and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="rosterflow.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with documents.parquet and labels.parquet",
        )
        subparser.add_argument(
            "--result", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    args.plan(get_spark_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
