"""Command line for the cohort job.

    spark-submit --py-files cohortkit.zip cohortkit/cli.py --patients PATH --encounters PATH --out DIR
    python -m cohortkit.cli --master "local[8]" --patients PATH --encounters PATH --out DIR

Inputs are Parquet tables or folders of headed CSV files (``--csv``). The job
publishes patients_clean, patient_master and the three activation summaries
under ``--out``; see :mod:`cohortkit.sources.outputs` for the layout.
"""

from __future__ import annotations

import argparse

from cohortkit.plans.job import run_cohort_job
from cohortkit.session import build_session, cluster_conf, input_size_bytes
from cohortkit.sources.csv import read_raw_csv
from cohortkit.sources.extracts import read_optional


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="cohortkit", description=__doc__.splitlines()[0])
    p.add_argument("--patients", required=True, help="patient extract (Parquet, or CSV folder with --csv)")
    p.add_argument("--encounters", help="encounter extract; omit to build the master from patients only")
    p.add_argument("--out", required=True, help="output folder (shared storage on a cluster)")
    p.add_argument("--csv", action="store_true", help="inputs are folders of headed CSV files")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="output format")
    p.add_argument("--no-encounters", action="store_true", help="switch the encounter step off")
    p.add_argument("--master", help="Spark master when not run through spark-submit, e.g. local[8]")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    inputs = [a.patients] + ([a.encounters] if a.encounters and not a.no_encounters else [])
    for key, value in cluster_conf(input_size_bytes(spark, *[p for p in inputs if _exists(spark, p)])).items():
        if key != "spark.sql.streaming.stateStore.providerClass":
            spark.conf.set(key, value)
    read = (lambda path: read_raw_csv(spark, path)) if a.csv else spark.read.parquet
    encounters = None
    if a.encounters:
        encounters = read_optional(spark, a.encounters, not a.no_encounters, read)
        if encounters is None and not a.no_encounters:
            print(f"encounter input {a.encounters} not found; building the master from patients only")
    master = run_cohort_job(
        spark, read(a.patients), a.out, encounters, include_encounters=not a.no_encounters, fmt=a.format
    )
    print(f"patient_master rows: {master.count()}")


def _exists(spark, path: str) -> bool:
    return read_optional(spark, path, True, lambda p: spark.read.format("binaryFile").load(p)) is not None


if __name__ == "__main__":
    main()
