"""Quality rules whose cutoffs follow each language and source, in built-in functions only.

The texts are measured once. Quantile sketches of the measures give every language and source its
own fences, which are then joined to the measures. A group too small for that takes the merged
sketches of its language, or else of the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by, struct

from aerocohort.llm import sketches
from aerocohort.llm.corpus import DOCUMENT_KEY, key_columns, store
from aerocohort.operators.joins import LookupTable, shuffle_join

WORD = r"r'[^\x20\x09-\x0D]+'"
SYMBOL_PATTERN = r"r'[#*$%&|<>]'"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Sorting the 3-word windows puts equal ones side by side. Mapping over a list of one names the
# sorted windows, so that they are worked out once.
_REPEATED_WORDS_SQL = """
    IF(size(words) < 4, 0, transform(
        array(sort_array(arrays_zip(
            slice(words, 1, size(words) - 2),
            slice(words, 2, size(words) - 2),
            slice(words, 3, size(words) - 2),
            sequence(1, size(words) - 2)
        ))),
        w -> size(array_distinct(flatten(transform(
            filter(
                sequence(1, size(w) - 1),
                i -> w[i].`1` = w[i - 1].`1` AND w[i].`2` = w[i - 1].`2` AND w[i].`0` = w[i - 1].`0`
            ),
            i -> concat(sequence(w[i].`3`, w[i].`3` + 2), sequence(w[i - 1].`3`, w[i - 1].`3` + 2))
        ))))
    )[0])
"""

# A group, its language and the corpus, each named by a text that is never null.
_SCOPES = (
    "to_json(array(string(lang), string(source)))",
    "to_json(array(string(lang)))",
    "'[]'",
)

_IQR = "(upper - lower)"


class Signal(NamedTuple):
    """A ratio of measures. Its fences lie at least ``margin`` beyond the quartiles.

    Quartiles say little of a signal that is mostly zero, so one with a ``junk_margin`` is also
    fenced by its tail. Values beyond a fence with that margin are no part of the tail, or else
    junk that fills a few hundredths of a group would make room for itself.
    """

    name: str
    formula: str
    margin: float
    fenced_below: bool = False
    junk_margin: float | None = None


SIGNALS = (
    Signal("word_length", "word_chars / n_words", margin=1.5, fenced_below=True),
    Signal("symbols", "n_symbols / n_words", margin=0.1, junk_margin=0.1),
    Signal("duplicate_lines", "n_dup_lines / n_lines", margin=0.1, junk_margin=0.35),
    Signal("repeated_words", "n_repeat_words / n_words", margin=0.1, junk_margin=0.35),
)


def measure(
    docs: DataFrame, *carried: str, measures: Sequence[str] = METRIC_COLUMNS
) -> DataFrame:
    """The ``measures`` of each whole ``text``, after the columns that are carried along.

    Words are what stands between ASCII white space. ``word_chars`` counts their code points,
    ``n_dup_lines`` the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in 3-word windows that the text has twice or more. ``n_lines``, given on request, counts
    all lines with a word. A null text measures 0 throughout.
    """
    text = "nvl(string(text), '')"
    measured = docs.selectExpr(
        *carried,
        f"regexp_extract_all({text}, {WORD}, 0) AS words",
        f"filter(split({text}, '\\n'), line -> line RLIKE {WORD}) AS lines",
        f"regexp_count({text}, {SYMBOL_PATTERN}) AS n_symbols",
    ).selectExpr(
        *carried,
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_REPEATED_WORDS_SQL}) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
    )
    return measured.selectExpr(*carried, *measures)


@dataclass(frozen=True)
class QualityRules:
    """Two base rules, and fences ``spread`` interquartile ranges beyond each signal's quartiles.

    Unlike a cut at a quantile, fences reject nothing in a group without outliers. They are drawn
    from all documents that pass the base rules, in groups of at least ``min_documents``. For a
    mostly-zero signal, the range from the upper quartile to the quantile ``tail`` takes the place
    of the interquartile range where it is wider.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    signals: tuple[Signal, ...] = SIGNALS
    spread: float = 3.0
    min_documents: int = 100
    tail: float = 0.99

    def judge(self, docs: DataFrame) -> DataFrame:
        """Give each row's ``doc_id``, ``MEASURES``, ``base_failed``, ``kept`` and ``outliers``.

        ``outliers`` names the signals beyond a fence; a value on a fence is within. A null or
        empty text fails the base rules. A null ``lang`` or ``source`` is a value like any other,
        and a null id stays null. Repeated rows each count and each get a result. Other columns
        are ignored. An empty table gives an empty result.
        """
        return self._verdicts(docs).select(
            "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "outliers"
        )

    def keep_good(self, docs: DataFrame) -> DataFrame:
        """The rows that :meth:`judge` keeps, with all their columns as they were."""
        rejected = self._verdicts(docs).filter("NOT kept")
        scope = expr(f"{_SCOPES[0]} AS scope")
        row = struct("*").alias("row")
        rows = docs.select(*key_columns(), scope, row)
        return rows.join(rejected, [*DOCUMENT_KEY, "scope"], "left_anti").select(
            "row.*"
        )

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        scopes = expr(f"array({', '.join(_SCOPES)}) AS scopes")
        named = docs.select(*key_columns(), "doc_id", "text", scopes)
        repetitive = f"100 * n_repeat_words > {self.max_repeated_percent} * n_words"
        measured = store(
            measure(
                named,
                *DOCUMENT_KEY,
                "doc_id",
                "scopes",
                measures=(*METRIC_COLUMNS, "n_lines"),
            ).selectExpr(
                "*",
                "scopes[0] AS scope",
                f"n_words < {max(self.min_words, 1)} OR {repetitive} AS base_failed",
            )
        )
        beyond = ", ".join(
            f"IF({formula} BETWEEN {name}_low AND {name}_high, NULL, '{name}')"
            for name, formula, *_ in self.signals
        )
        outliers = (
            f"IF(base_failed, array(), array_compact(array({beyond}))) AS outliers"
        )
        return (
            LookupTable.store(self._thresholds(measured.filter("NOT base_failed")))
            .attach(measured, ["scope"])
            .selectExpr("*", outliers)
            .selectExpr("*", "NOT base_failed AND size(outliers) = 0 AS kept")
        )

    def _thresholds(self, measured: DataFrame) -> DataFrame:
        """The fences of each group, from the narrowest of its scopes that is large enough."""
        pairs = ", ".join(
            f"'{name}', double({formula})" for name, formula, *_ in self.signals
        )
        values = measured.selectExpr(
            "scopes", f"stack({len(self.signals)}, {pairs}) AS (signal, value)"
        )
        by_group = store(sketches.build_sketches(values, ["scopes", "signal"]))
        scoped = by_group.selectExpr("*", "posexplode(scopes) AS (width, scope)")
        fences = self._fences(sketches.merge(scoped, ["scope", "signal"]))
        large_enough = f"count >= {self.min_documents} OR scope = {_SCOPES[-1]}"
        usable = LookupTable.store(fences.filter(large_enough))
        limits = [
            f"{signal.name}_{side}"
            for signal in self.signals
            for side in ("low", "high")
        ]
        return (
            usable.attach(
                scoped.select("scopes", "width", "scope").distinct(), ["scope"], "inner"
            )
            .groupBy(expr("scopes[0] AS scope"))
            .agg(min_by(struct(*limits), "width").alias("limits"))
            .select("scope", "limits.*")
        )

    def _fences(self, merged: DataFrame) -> DataFrame:
        """A row per scope, with its ``count`` of documents and each signal's two fences."""
        fences = []
        for name, _, margin, fenced_below, junk_margin in self.signals:
            width = _IQR if junk_margin is None else f"greatest({_IQR}, tail - upper)"
            reach = self._reach(width, margin)
            low = f"lower - {reach}" if fenced_below else "0D"
            for side, fence in (("low", low), ("high", f"upper + {reach}")):
                fences.append(
                    expr(f"max(IF(signal = '{name}', {fence}, NULL)) AS {name}_{side}")
                )
        count = F.max("documents").alias("count")
        return self._quantiles(merged).groupBy("scope").agg(count, *fences)

    def _quantiles(self, merged: DataFrame) -> DataFrame:
        """Each sketch's ``documents``, ``lower`` and ``upper`` quartile, and junk-free ``tail``."""
        keys = ["scope", "signal"]
        quartiles = sketches.estimate_quantiles(
            merged, keys, {"lower": 0.25, "upper": 0.75}
        )
        quartiles = quartiles.withColumnRenamed("count", "documents")
        reaches = " ".join(
            f"WHEN '{signal.name}' THEN {self._reach(_IQR, signal.junk_margin or 0)}"
            for signal in self.signals
        )
        junk_fence = f"upper + CASE signal {reaches} END"
        usual = sketches.truncate_sketches(
            shuffle_join(merged, quartiles, keys), junk_fence
        )
        return sketches.estimate_quantiles(
            usual, quartiles.columns, {"tail": self.tail}
        )

    def _reach(self, width: str, margin: float) -> str:
        return f"greatest({self.spread}D * {width}, {margin}D)"
