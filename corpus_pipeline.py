"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tonearm.llm import stages
from tonearm.session import build_session

STAGES = [
    ("quality", stages.keep_good_quality),
    ("language", stages.keep_known_languages),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing results to ``output_dir`` if set."""
    return stages.run_stages(spark, STAGES, sf_dir, output_dir)


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args, spark = parser.parse_args(), build_session()
    run(spark, args.corpus, args.output)
    for stage_name, _ in STAGES:
        row_count = spark.read.parquet(f"{args.output}/{stage_name}").count()
        print(f"{stage_name}: {row_count} documents")


if __name__ == "__main__":
    main()
