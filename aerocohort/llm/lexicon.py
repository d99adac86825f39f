"""Lexicon for the abuse grammar: a small English core plus entries learned from labelled texts.

Words are counted, scored and filtered in Spark. Only the selected entries are collected to the
driver, so the size of a lexicon is bounded only by the vocabulary of the examples.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    inline,
    lit,
    log,
)

from aerocohort.llm.corpus import apply_arrow_udf, store
from aerocohort.llm.grammar import build_abuse_grammar
from aerocohort.llm.kernels.clauses import (
    STEM_WILDCARD,
    ClauseScorer,
    LexiconEntry,
    Symbol,
    ContextZone,
    word_counts,
)

# Common English words for each class. Words in other languages are learned or supplied.
CORE_WORDS = {
    Symbol.INSULT: """
        asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot idiots
        imbecile jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
    """,
    Symbol.VIOLENCE: "choke hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.INTENSIFIER: "absolute bloody complete damn filthy fucking total totally utter utterly",
    Symbol.INTENT: "deserve going gonna i'll must shall should wanna want we'll will",
    Symbol.TARGET: "y'all you you'll you're your yours yourself yourselves",
    Symbol.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        shouldn't wasn't weren't won't wouldn't
    """,
    Symbol.REPORT: """
        according alleged called claimed claims quoted replied reported said says shouted told
        tweeted wrote yelled
    """,
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", : but however yet",
}

# Length range of candidate stems.
SHORTEST_STEM, LONGEST_STEM = 3, 12

# Minimum odds ratio and log-likelihood ratio for a word to be predictive of a label.
MIN_LIFT, MIN_EVIDENCE = 8, 10

# An entry is redundant in a toxic example with at least INSULTS_TO_EXPLAIN occurrences of insults
# that have FAR_CLEARER times its evidence. It is kept if non-redundant in MIN_EXAMPLES examples.
INSULTS_TO_EXPLAIN = 4
MIN_EXAMPLES = 3
FAR_CLEARER = 4

# Minimum ratio of a cue's count in its context zone to the count expected from its overall rate.
MIN_ASSOCIATION = 2

_WORD_COUNTS_SCHEMA = "array<struct<word string, zone bigint, uses bigint>>"
_LABEL_AGGREGATES = (
    "sum(label) AS toxic",
    "sum(1 - label) AS clean",
    "sum(uses) AS uses",
)


def build_lexicon(words_by_symbol: Mapping[Symbol, str]) -> dict[str, LexiconEntry]:
    """Build lexicon entries from each class's lowercase words. A trailing * marks a stem."""
    return {
        word: LexiconEntry(symbol)
        for symbol, words in words_by_symbol.items()
        for word in words.split()
    }


CORE_LEXICON = build_lexicon(CORE_WORDS)


def learn_lexicon(
    examples: DataFrame, seed_lexicon: Mapping[str, LexiconEntry]
) -> dict[str, LexiconEntry]:
    """Extend a lexicon with insults and nearby cues learned from materialized labelled examples.

    Seed insults are downweighted by their use in clean examples. Other seed entries are unchanged.
    """
    words = examples.select(
        "doc_id", "label", inline(apply_arrow_udf(word_counts, _WORD_COUNTS_SCHEMA))
    )
    counts = store(words.groupBy("word").agg(*map(expr, _LABEL_AGGREGATES)))
    n_toxic, n_clean, n_occurrences = counts.selectExpr(
        "sum(toxic)", "sum(clean)", "sum(uses)"
    ).first()
    if not n_toxic or not n_clean:
        return dict(seed_lexicon)
    base_rate = n_toxic / (n_toxic + n_clean)
    seed_insults = [
        word for word, entry in seed_lexicon.items() if entry.symbol is Symbol.INSULT
    ]
    reweighted = {
        row.word: LexiconEntry(
            Symbol.INSULT,
            _normalized_excess_rate(
                (row.toxic + 2) / (row.toxic + row.clean + 2), base_rate
            ),
        )
        for row in counts.filter(col("word").isin(seed_insults)).collect()
    }
    candidates = _select_best_entries(
        counts.filter(~col("word").isin(list(seed_lexicon))), base_rate
    )
    learned = {
        row.entry: LexiconEntry(
            Symbol.INSULT, _normalized_excess_rate(row.share, base_rate)
        )
        for row in _prune_redundant_entries(
            examples.filter("label = 1"), candidates, seed_insults
        ).collect()
    }
    lexicon = {**dict(sorted(learned.items())), **seed_lexicon, **reweighted}
    return lexicon | _learn_cues(
        examples, lexicon, counts.selectExpr("word", f"uses / {n_occurrences} AS rate")
    )


def _normalized_excess_rate(toxic_rate: float, base_rate: float) -> float:
    """Return how far the toxic rate exceeds the base rate, scaled to [0, 1]."""
    return max(toxic_rate - base_rate, 0.0) / (1 - base_rate)


def _judged(counts: DataFrame, base_rate: float) -> DataFrame:
    """Keep rows whose smoothed toxic rate (``share``) differs significantly from the base rate.

    Also adds the log-likelihood ratio as ``evidence`` and the odds ratio as ``lift``.
    """
    evidence_sql = (
        f"toxic * ln(share / {base_rate}D) + clean * ln((1 - share) / {1 - base_rate}D)"
    )
    lift_sql = f"share / (1 - share) / {base_rate / (1 - base_rate)}D"
    return (
        counts.selectExpr("*", f"(toxic + {base_rate}D) / (toxic + clean + 1) AS share")
        .selectExpr("*", f"{evidence_sql} AS evidence", f"{lift_sql} AS lift")
        .filter(f"evidence >= {MIN_EVIDENCE}")
    )


def _select_best_entries(counts: DataFrame, base_rate: float) -> DataFrame:
    """Select each ``word``'s highest-evidence insult ``entry``, if any: the word itself or a stem.

    Nested stems with equal counts tie on evidence, in which case the longest is selected.
    """
    lengths_sql = (
        f"filter(sequence({SHORTEST_STEM}, {LONGEST_STEM}), n -> n < length(word))"
    )
    stems_sql = (
        f"transform({lengths_sql}, n -> concat(left(word, n), '{STEM_WILDCARD}'))"
    )
    candidates = counts.selectExpr(
        "*", f"posexplode(array_append({stems_sql}, word)) AS (place, entry)"
    )
    totals = candidates.groupBy("entry").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    return (
        candidates.filter("toxic > 0")
        .select("word", "place", "entry")
        .join(_judged(totals, base_rate).filter(f"lift >= {MIN_LIFT}"), "entry")
        .groupBy("word")
        .agg(expr("max(struct(evidence, place, entry, share)) AS best"))
        .select("word", "best.*")
    )


def _prune_redundant_entries(
    toxic_examples: DataFrame, candidates: DataFrame, seed_insults: list[str]
) -> DataFrame:
    """Keep the entries needed to explain toxic examples, dropping harmless co-occurring words."""
    # Seed insults have no candidate entry, so they default to far more evidence than any candidate.
    log_evidence = log(float(FAR_CLEARER), coalesce("evidence", lit(1e100)))
    stronger_insults_window = (
        Window.partitionBy("doc_id")
        .orderBy(-log_evidence)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        toxic_examples.select(
            "doc_id", inline(apply_arrow_udf(word_counts, _WORD_COUNTS_SCHEMA))
        )
        .join(candidates, "word", "left")
        .filter(col("entry").isNotNull() | col("word").isin(seed_insults))
        .withColumn("explained", F.sum("uses").over(stronger_insults_window))
        .filter(f"entry IS NOT NULL AND nvl(explained, 0) < {INSULTS_TO_EXPLAIN}")
        .groupBy("entry", "share")
        .agg(count_distinct("doc_id").alias("examples"))
        .filter(f"examples >= {MIN_EXAMPLES}")
    )


def _learn_cues(
    examples: DataFrame, lexicon: dict[str, LexiconEntry], word_rates: DataFrame
) -> dict[str, LexiconEntry]:
    """Learn cue words that co-occur with attacks and shift the odds of a toxic label.

    A word that predicts a clean label from well before an attack marks reported speech; one that
    does so only from nearby is a negation. A nearby word that predicts a toxic label is a target.
    Negated or reported attacks are harmless regardless of target, so those examples are excluded
    when learning targets.
    """
    contexts_col = apply_arrow_udf(
        ClauseScorer(build_abuse_grammar(), lexicon).contexts, _WORD_COUNTS_SCHEMA
    )
    contexts = store(examples.select("doc_id", "label", inline(contexts_col)))
    predictive_words = _find_predictive_words(contexts, word_rates)
    symbol_by_zone = {
        ContextZone.BEFORE: Symbol.NEGATION,
        ContextZone.EARLIER: Symbol.REPORT,
    }
    mitigating_cues = {
        word: LexiconEntry(symbol_by_zone[zone])
        for word, zone, lift in predictive_words
        if lift < 1 and zone in symbol_by_zone
    }
    if mitigating_cues:
        mitigated = contexts.filter(col("word").isin(list(mitigating_cues)))
        predictive_words = _find_predictive_words(
            contexts.join(mitigated, "doc_id", "left_anti"), word_rates
        )
    return {
        word: LexiconEntry(Symbol.TARGET)
        for word, _, lift in predictive_words
        if lift > 1
    } | mitigating_cues


def _find_predictive_words(contexts: DataFrame, word_rates: DataFrame) -> list[Row]:
    """Return each ``word`` that is overrepresented in a ``zone`` with a significant ``lift``."""
    n_attack_docs, n_toxic_docs, *zone_sizes = contexts.selectExpr(
        "count(DISTINCT doc_id)",
        "count(DISTINCT IF(label = 1, doc_id, NULL))",
        *(f"sum(IF(zone = {zone.value}, uses, 0))" for zone in ContextZone),
    ).first()
    if n_toxic_docs in (0, n_attack_docs):
        return []
    counts = contexts.groupBy("word", "zone").agg(*map(expr, _LABEL_AGGREGATES))
    predictive_words = (
        _judged(counts, n_toxic_docs / n_attack_docs)
        .join(word_rates, "word")
        .filter(
            col("uses") >= MIN_ASSOCIATION * col("rate") * get(lit(zone_sizes), "zone")
        )
        .filter(
            f"lift <= 1 / {MIN_LIFT} OR (lift >= {MIN_LIFT} AND zone != {ContextZone.EARLIER.value})"
        )
    )
    return sorted(predictive_words.select("word", "zone", "lift").collect())
