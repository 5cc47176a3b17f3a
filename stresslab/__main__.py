"""Command-line entry point: ``python -m stresslab JOB DATA_DIR OUT_DIR``.

JOB is one of ``full`` (two early-stopped boosted models, stacker and tuned rank blend),
``ensemble`` (three boosted models), ``fast`` (two fixed-round models), ``baseline``
(logistic regression with profiles and importance), ``save-model`` (fit the
logistic regression and keep it for later rows), ``ledger-scores`` (score raw-feed
customers), ``fill-snapshots`` (missing numbers replaced by train medians),
``clean-ledger`` (validate and deduplicate the feed), ``build-snapshots`` (roll the
raw feed up into snapshots), ``publish-snapshots`` (the same from what had arrived by
the snapshot date, as a table that can be corrected) and ``calibrated`` (baseline
probabilities turned into observed stress rates). DATA_DIR holds one
Parquet or headed CSV file per table; the job writes its outputs under OUT_DIR.
"""

from __future__ import annotations

import argparse
import json


def main(argv: list[str] | None = None) -> dict:
    from stresslab.plans import baseline, calibration, corrections, ledger, preparation, scoring
    from stresslab.session import build_session

    jobs = {
        "full": scoring.full_stack_job,
        "ensemble": scoring.ensemble_job,
        "fast": scoring.fast_job,
        "baseline": baseline.baseline_job,
        "save-model": baseline.save_model_job,
        "ledger-scores": scoring.ledger_scoring_job,
        "fill-snapshots": preparation.fill_snapshots_job,
        "clean-ledger": ledger.load_clean_ledger_job,
        "build-snapshots": lambda spark, data, out: {"snapshots": ledger.build_snapshots_job(spark, data, f"{out}/snapshots")},
        "publish-snapshots": lambda spark, data, out: {"snapshots": corrections.publish_snapshots_job(spark, data, f"{out}/snapshots")},
        "calibrated": calibration.calibrated_scoring_job,
    }
    parser = argparse.ArgumentParser(prog="python -m stresslab", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None, help="Spark master; by default the one the launcher sets")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = jobs[args.job](spark, args.data_dir, args.out_dir)
    summary = {k: v for k, v in (result.items() if isinstance(result, dict) else []) if isinstance(v, (str, int, float))}
    print(json.dumps({"job": args.job, "out_dir": args.out_dir, **summary}))
    return summary


if __name__ == "__main__":
    main()
