"""From raw documents to training tokens, in five stages.

Each stage consumes the previous stage's full output. Results are written as Parquet to the shared
directory and read back, so executor loss recomputes at most part of one stage. Every stage except
the last preserves its input columns.

Null or empty text passes every filter and produces no tokens. Null IDs, languages and sources pass
through. Text is never truncated. Duplicate rows count as one document and are deduplicated in the
third stage. Among copies, the one with the lowest ID is kept. Empty input produces empty output.
The filters pass extra columns through unchanged, even if an operator uses the same name internally.

When run as a script, it saves every stage's table to an output directory and resumes if restarted.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerocohort.llm.byte_pairs import BytePairTokenizer
from aerocohort.llm.corpus import Corpus, held_out, store
from aerocohort.llm.decontamination import Decontaminator
from aerocohort.llm.near_duplicates import NearDuplicateDetector
from aerocohort.llm.repeated_lines import LineDedup
from aerocohort.llm.runs import Stage, run_stages
from aerocohort.llm.toxicity import ToxicityScorer
from aerocohort.llm.vocabularies import BYTE_RANKS_FILE, resolve_vocabulary_path
from aerocohort.session import build_session
from aerocohort.sources.workspace import releases_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a grammar-based scorer fitted on the labelled data in ``sf_dir``.

    A score of exactly 0.5 counts as toxic. Null and empty texts are kept, duplicate rows are kept
    or dropped together, and all columns are preserved.
    """
    corpus = Corpus(spark, sf_dir)
    scorer = ToxicityScorer().fit(
        corpus.documents(), corpus.labels().filter(~held_out())
    )
    return scorer.drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and drop documents that contain nothing else.

    The occurrence with the lowest ID is kept, as are null and empty texts. Duplicate rows do not
    count as copies of each other. Only ``text`` and ``n_chars`` are modified.
    """
    return LineDedup().remove_repeats(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (at least 80% overlap in 5-word shingles).

    The document with the lowest ID is kept, deduplicated to a single row. Texts with no words are
    not clustered and are kept. All columns are preserved.
    """
    return NearDuplicateDetector().keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a copy of an item from the benchmark in ``sf_dir``.

    Null or empty texts and items never match, duplicate rows are kept or dropped together, and all
    columns are preserved.
    """
    return Decontaminator().drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and whether they decode back to the original text.

    Null or empty text produces no tokens. Only the ID, language and source columns carry over.
    """
    tokenizer = BytePairTokenizer(resolve_vocabulary_path(BYTE_RANKS_FILE))
    return tokenizer.round_trip(docs).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = binary(nvl(string(text), '')) AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, keeping only the final output on disk."""
    docs = Corpus(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = _run_stage(stage, spark, docs, sf_dir)
    return docs


@releases_scratch
def _run_stage(
    stage: Stage, spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return store(stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Store all stages in an output folder, and print what each has kept."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    parser.add_argument("--fresh", action="store_true", help="redo finished stages too")
    parser.add_argument("--master", help="a Spark master, unless spark-submit sets one")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    corpus = Corpus(spark, args.data)
    for result in run_stages(corpus, STAGES, args.output, resume=not args.fresh):
        suffix = " (finished earlier)" if result.reused else ""
        print(
            f"{result.stage}: kept {result.kept:,} of {result.given:,} rows{suffix}",
            flush=True,
        )


if __name__ == "__main__":
    main()
