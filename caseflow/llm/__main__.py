"""Command-line interface for the corpus jobs: ``python -m caseflow.llm JOB DATA_DIR RESULT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from caseflow.llm import queries
from caseflow.session import build_session
from caseflow.sources.workspace import discarding_intermediates


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job from :mod:`caseflow.llm.queries` and write its result as Parquet."""
    jobs = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(prog="caseflow.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and embeddings"
    )
    parser.add_argument("result_dir", help="new folder for the result as Parquet")
    arguments = parser.parse_args(argv)
    spark = build_session()
    with discarding_intermediates(spark):
        jobs[arguments.job](spark, arguments.data_dir).write.parquet(
            arguments.result_dir
        )


if __name__ == "__main__":
    main()
