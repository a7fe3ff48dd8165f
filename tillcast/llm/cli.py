"""Command-line interface: ``python -m tillcast.llm JOB DATA_DIR [options]``.

Each job's options are generated from the keyword-only parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillcast.llm import jobs
from tillcast.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.page_texts,
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.source_mix,
    jobs.token_digests,
    jobs.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and show or save its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast.llm", description="Corpus preparation jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new folder instead of showing it",
        )
        for name, default in (job.__kwdefaults__ or {}).items():
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                "--" + name.replace("_", "-"), type=arg_type, default=default
            )
    return parser
