"""Run a built-in corpus query on a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from starload.llm import queries
from starload.session import build_session

_QUERIES = (
    queries.document_quality,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.near_duplicates,
    queries.document_token_counts,
    queries.document_rule_verdicts,
    queries.documents_without_repeats,
    queries.packing_layout,
    queries.document_likelihoods,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starload.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(query.__name__, help=summary)
        command.add_argument("source", help="folder of the input tables")
        command.add_argument("output", help="new folder for the result")
        command.add_argument(
            "--master", help="Spark master, if not run through spark-submit"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(options.master), options.source).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
