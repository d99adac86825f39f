"""Queries that run each operator on the full corpus in a data directory, with default parameters.

Models are trained on 80% of the documents. The remaining 20% are marked ``held_out``, so that
results can be evaluated against unseen labels.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from aerocohort.llm.byte_pairs import BytePairTokenizer
from aerocohort.llm.corpus import Corpus, held_out, store
from aerocohort.llm.decontamination import Decontaminator
from aerocohort.llm.languages import LanguageIdentifier
from aerocohort.llm.near_duplicates import NearDuplicateDetector
from aerocohort.llm.quality_model import QualityClassifier
from aerocohort.llm.quality_rules import QualityRules
from aerocohort.llm.repeated_lines import LineDedup
from aerocohort.llm.repeated_strings import remove_repeated_strings
from aerocohort.llm.token_alignment import TokenAligner
from aerocohort.llm.token_counts import with_token_counts
from aerocohort.llm.toxicity import ToxicityScorer
from aerocohort.llm.vector_search import ThresholdSearch
from aerocohort.llm.vectors import quantise_embeddings
from aerocohort.llm.vocabularies import (
    BYTE_RANKS_FILE,
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    WORD_TOKENIZER_FILE,
    resolve_vocabulary_path,
)
from aerocohort.sources.workspace import releases_scratch

# Reference implementation of :func:`top_neighbours` in DuckDB SQL.
TOP_NEIGHBOURS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scores
    QUALIFY rank <= 5
"""


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match between a document and a benchmark item, with its alignment."""
    corpus = Corpus(spark, data_dir)
    return Decontaminator().matches(corpus.documents(), corpus.benchmark())


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    return QualityRules().judge(Corpus(spark, data_dir).documents())


def minhash_dedup(
    spark: SparkSession, data_dir: str, shingle_words: int = 2
) -> DataFrame:
    """Assign each document to a near-duplicate group and keep the first document in each group."""
    return NearDuplicateDetector(shingle_words).groups(
        Corpus(spark, data_dir).documents()
    )


def toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score each document for toxicity and count the clauses matched by the grammar."""
    corpus = Corpus(spark, data_dir)
    scorer = ToxicityScorer().fit(
        corpus.documents(), corpus.labels().filter(~held_out())
    )
    scored = scorer.score(corpus.documents())
    return _select_predictions(
        scored, threshold, "size(clauses) AS n_clauses", "clause_weight"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over the token limit."""
    docs = Corpus(spark, data_dir).documents()
    return with_token_counts(
        docs, resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(nvl(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language from its text."""
    docs = Corpus(spark, data_dir).documents()
    vocabulary_path = resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    identifier = LanguageIdentifier.fit(docs.filter(~held_out()), vocabulary_path)
    return identifier.identify(docs).select("doc_id", held_out(), "lang_pred", "score")


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, length: int = 400, passage_words: int = 51
) -> DataFrame:
    """Remove all repeated ``length``-byte substrings and return removal stats and remaining text.

    A character split by a removal becomes a replacement character in ``text``. ``has_repeats`` is
    true if any bytes were removed or the document has a repeated ``passage_words``-word passage.
    """
    docs = Corpus(spark, data_dir).documents()
    return remove_repeated_strings(
        docs, length, passage_words=passage_words
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_passage_words",
        "size(spans) > 0 OR n_passage_words > 0 AS has_repeats",
        "make_valid_utf8(string(kept)) AS text",
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids and its decoded bytes."""
    tokenizer = BytePairTokenizer(
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return tokenizer.round_trip(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_classifier(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document for quality and report the term that lowers its score the most."""
    corpus = Corpus(spark, data_dir)
    classifier = QualityClassifier.fit(
        corpus.documents(), corpus.labels().filter(~held_out())
    )
    return _select_predictions(
        classifier.score(corpus.documents()), threshold, "weakest_term"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines seen earlier in the corpus and return each document's updated text."""
    return LineDedup().report(Corpus(spark, data_dir).documents())


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""
    paths = (
        resolve_vocabulary_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)
    )
    aligner = TokenAligner(*paths)
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    aligned = aligner.align(
        Corpus(spark, data_dir).documents(), [*count_cols, "groups", "pairs"]
    )
    digest_sql = "IF(n_groups > 0, sha2(groups, 256), '') AS groups_sha256"
    scored = aligner.agreement(aligned.selectExpr("* EXCEPT (groups)", digest_sql))
    return scored.select("doc_id", *count_cols, "n_best", "count_sum", "groups_sha256")


@releases_scratch
def top_neighbours(
    spark: SparkSession, data_dir: str, count: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top inner-product neighbours of embeddings with ids divisible by ``query_every``."""
    vectors = store(quantise_embeddings(Corpus(spark, data_dir).embeddings()))
    return store(
        ThresholdSearch(count).top(
            vectors.filter(col("vec_id") % query_every == 0), vectors
        )
    )


def _select_predictions(
    scored: DataFrame, threshold: float, *explanation_exprs: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), "score", predicted, *map(expr, explanation_exprs)
    )
