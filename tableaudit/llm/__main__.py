"""CLI entry point for running corpus jobs with ``python -m tableaudit.llm``."""

from collections.abc import Sequence

from tableaudit import cli
from tableaudit.llm import jobs
from tableaudit.plans.catalog import discover_jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus job, and show or save its result."""
    description = "Prepare a text corpus for training language models, on Apache Spark."
    cli.main(
        argv, cli.build_parser(discover_jobs([jobs]), "tableaudit.llm", description)
    )


if __name__ == "__main__":
    main()
