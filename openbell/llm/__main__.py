"""Command-line interface: `python -m openbell.llm <plan> --data <folder> [--out <folder>]`."""

import argparse
from collections.abc import Sequence

from openbell.llm import plans
from openbell.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.filter_urls,
        plans.extract_page_texts,
        plans.scan_licenses,
        plans.count_document_tokens,
        plans.fingerprint_documents,
        plans.score_cross_entropy,
        plans.score_quality,
        plans.near_duplicate_classes,
        plans.flag_contaminated,
        plans.mix_sources,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus plan, and write its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser(prog="openbell.llm")
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument("--data", required=True, help="the folder with the tables")
    parser.add_argument("--out", help="a new folder for the result")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with so many cores"
    )
    args = parser.parse_args(argv)
    result = PLANS[args.plan](build_session(local_cores=args.local_cores), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
