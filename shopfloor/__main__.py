"""Command line: ``python -m shopfloor <job> --tables DIR --out DIR [--master URL]``.

Jobs: ``store-features``, ``customer-rfm`` and ``model-comparison`` read their tables from
``DIR/<table>.parquet``. ``store-features-csv`` reads raw files ``DIR/<table>.csv``, and
``customer-rfm-workbooks`` the workbooks ``DIR/*.xlsx``. Outputs replace earlier ones under
the output folder.
"""

from __future__ import annotations

import argparse

from shopfloor.plans import jobs
from shopfloor.session import build_session

JOBS = {
    "store-features": jobs.store_features_job,
    "store-features-csv": jobs.store_features_csv_job,
    "customer-rfm": jobs.customer_rfm_job,
    "customer-rfm-workbooks": jobs.customer_rfm_workbooks_job,
    "model-comparison": jobs.model_comparison_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopfloor", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder with the inputs")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables, args.out).show()


if __name__ == "__main__":
    main()
