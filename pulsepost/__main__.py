"""Command line for the jobs: ``python -m pulsepost <job> [options]``.

Jobs:
  reports   read the stored count and length series (Parquet folders), replace the report tables
  land      decode every topic record of a data folder and land it partitioned by event date
  publish   flatten and encode raw statuses and append them to a topic folder
  train     train the sentiment model from a header-less Latin-1 CSV corpus and save it
  predict   score the probe texts of a data folder with a saved model
  stream    run the windowed aggregates over a folder of landed topic files
"""

from __future__ import annotations

import argparse
import json

from pulsepost.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="pulsepost", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job", choices=["reports", "land", "publish", "train", "predict", "stream"])
    ap.add_argument("--data", help="folder holding the Parquet tables")
    ap.add_argument("--counts", help="count series folder (reports) or output folder (stream)")
    ap.add_argument("--lengths", help="length series folder (reports) or output folder (stream)")
    ap.add_argument("--out", help="output folder")
    ap.add_argument("--csv", help="labelled corpus CSV (train)")
    ap.add_argument("--model", help="model folder (train, predict)")
    ap.add_argument("--topic", help="folder of landed topic files (stream) or topic folder (publish)")
    ap.add_argument("--checkpoints", help="checkpoint root (stream)")
    ap.add_argument("--fraction", type=float, default=0.0625)
    ap.add_argument("--cap", type=int, default=100_000)
    ap.add_argument("--master")
    a = ap.parse_args(argv)
    spark = build_session(f"pulsepost-{a.job}", master=a.master)

    from pulsepost.plans import jobs
    from pulsepost.plans.posts import landed_posts
    from pulsepost.sources.folders import read_folder
    from pulsepost.sources.tables import read_table

    if a.job == "reports":
        out = jobs.batch_reports(read_folder(spark, a.counts), read_folder(spark, a.lengths), a.out)
        for name, df in out.items():
            print(name)
            df.show(20, truncate=False)
    elif a.job == "land":
        jobs.land_posts(landed_posts(spark, a.data), a.out)
    elif a.job == "publish":
        jobs.publish_statuses(read_table(spark, a.data, "status_feed"), a.topic, a.out)
    elif a.job == "train":
        row = jobs.train_job(spark, a.csv, a.model, a.fraction, a.cap).first()
        print(json.dumps(row.asDict()))
    elif a.job == "predict":
        jobs.predict_job(spark, a.model, read_table(spark, a.data, "probe_texts"), a.out).show(truncate=False)
    elif a.job == "stream":
        from pulsepost.sources.topic import read_topic_files
        from pulsepost.streaming.jobs import Sink, run_aggregates

        records = read_topic_files(spark, a.topic, position=f"{a.checkpoints}/first_start")
        run_aggregates(spark, records, Sink(path=a.counts), Sink(path=a.lengths), a.checkpoints)
    spark.stop()


if __name__ == "__main__":
    main()
