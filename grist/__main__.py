"""Command line: ``python -m grist <job> [arguments]``.

Examples::

    python -m grist page-views logs/ out/views out/rejects
    python -m grist word-count books/ out/words
    python -m grist word-count-excluding books/ stop_words.txt out/words
    python -m grist order-join exports/ out/orders
    python -m grist secondary-sort pairs/ out/sorted
    python -m grist emp-case emp.parquet out/emp_case
    python -m grist copy-column cells.parquet cells.parquet out/cells
    python -m grist copy-column a.parquet b.parquet out/cells --family info --qualifier mobile
    python -m grist move-columns cells.parquet out/cells ops:profile student_info f1:age=info:age f1:phone=info:mobile
    python -m grist apply-mutations cells.parquet cell_mutations.parquet out/store
    python -m grist stream-daily-traffic arriving-logs/ out/traffic
    python -m grist stream-words arriving-lines/ out/words --once
"""

from __future__ import annotations

import argparse
import json
import sys

from grist import jobs
from grist.session import build_session

_JOBS = {
    "page-views": (jobs.page_views_job, ["input", "output", "rejects_output"]),
    "word-count": (jobs.word_count_job, ["input", "output"]),
    "word-count-excluding": (jobs.word_count_excluding_job, ["input", "word_list", "output"]),
    "order-join": (jobs.order_join_job, ["input", "output"]),
    "order-join-lenient": (jobs.order_join_lenient_job, ["input", "output", "quarantine"]),
    "shop-tables": (jobs.shop_tables_job, ["input", "customers", "orders", "quarantine"]),
    "secondary-sort": (jobs.secondary_sort_job, ["input", "output"]),
    "secondary-sort-lenient": (jobs.secondary_sort_lenient_job, ["input", "output"]),
    "pair-global-sort": (jobs.pair_global_sort_job, ["input", "output"]),
    "emp-case": (jobs.emp_case_job, ["input", "output"]),
    "name-buckets": (jobs.name_buckets_job, ["input", "output"]),
    "log-table": (jobs.log_table_job, ["input", "table", "quarantine"]),
    "copy-column": (jobs.copy_column_job, ["source", "target", "output"]),
    "move-columns": (jobs.move_columns_job, ["cells", "output", "source_table", "target_table", "columns"]),
    "daily-sales": (jobs.daily_sales_job, ["input", "output", "aside"]),
    "apply-mutations": (jobs.apply_mutations_job, ["cells", "mutations", "output"]),
    "scan-cells": (jobs.scan_cells_job, ["cells", "output"]),
    "stream-words": (jobs.word_count_stream_job, ["input", "output"]),
    "stream-page-views": (jobs.page_views_stream_job, ["input", "output"]),
    "stream-hourly-views": (jobs.hourly_views_stream_job, ["input", "output"]),
    "stream-daily-traffic": (jobs.daily_traffic_stream_job, ["input", "output"]),
    "stream-visits": (jobs.visits_stream_job, ["input", "output"]),
    "stream-mutations": (jobs.mutations_stream_job, ["cells", "input", "output"]),
    "ingest-log": (jobs.ingest_log_job, ["input", "table"]),
}

_COPY_OPTIONS = ("source_table", "target_table", "family", "qualifier")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="grist", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, args) in _JOBS.items():
        doc = (_JOBS[name][0].__doc__ or "").strip().split("\n\n")[0].replace("\n", " ")
        p = sub.add_parser(name, help=doc, description=doc)
        for a in args:
            p.add_argument(a, nargs="+" if a == "columns" else None)
        if name == "apply-mutations":
            p.add_argument("--mode", default="all", choices=["all", "puts", "deletes", "delete-all-versions"])
        if name == "copy-column":
            for option in _COPY_OPTIONS:
                p.add_argument(f"--{option.replace('_', '-')}", default=argparse.SUPPRESS)
        if name.startswith("stream-"):
            p.add_argument("--once", action="store_true", help="stop at the end of the present input")
    ns = parser.parse_args(argv)
    fn, args = _JOBS[ns.job]
    spark = build_session(app_name=f"grist {ns.job}")
    kwargs = {o: getattr(ns, o) for o in ("mode", "once", *_COPY_OPTIONS) if o not in args and hasattr(ns, o)}
    result = fn(spark, *[getattr(ns, a) for a in args], **kwargs)
    if result is not None:
        print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
