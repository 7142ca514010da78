"""Command-line interface: ``python -m nightkeep.llm JOB DATA_DIR [--save DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from nightkeep.llm import queries
from nightkeep.session import build_session

JOBS = (
    queries.filter_urls,
    queries.extract_pages,
    queries.score_quality,
    queries.find_exact_duplicates,
    queries.find_near_duplicates,
    queries.scan_secrets,
    queries.bpe_round_trip,
    queries.pack_sequences,
    queries.export_token_files,
    queries.find_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then save its result or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="nightkeep.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds TABLE.parquet for each table"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        for name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", metavar="DIR")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    save_dir = options.pop("save")
    result_df = job(build_session(), **options)
    if save_dir:
        result_df.write.parquet(save_dir)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
