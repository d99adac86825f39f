"""Deleting runs of lines that occurred earlier in the corpus, in built-in functions only.

A window is a shortest run that is worth deleting. Winnowing selects the least line hash of every
window as a fingerprint, so two copies of such a run always share one. The positions of a repeated
fingerprint are extended both ways together: they are grouped by the lines before and after them,
which finds every match without forming pairs.

Boilerplate can be shorter than such a run, so there is a second size of window: a single line. Its
fingerprints go through the same join, but count only if several documents share them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    struct,
)

from aerocohort.llm.corpus import DOCUMENT_KEY, key_columns, wrap_with_key, store
from aerocohort.operators.joins import skew_join, shuffle_join
from aerocohort.sources.workspace import releases_scratch

# Trimming stops at the first character of a word, whereas a pattern would decode the whole text.
_NON_BLANK_SQL = r"trim(LEADING ' \t\n\u000B\u000C\r' FROM {}) != ''"

# The lines with a word. Two unrelated hashes make a mix-up unlikely even among 10^12 lines.
_LINES_SQL = f"""
    filter(
        transform(split(string(text), '\\n'), (line, number) -> IF(
            {_NON_BLANK_SQL.format("line")},
            named_struct(
                'number', number, 'hash', xxhash64(line), 'check', hash(line), 'chars', length(line)
            ),
            NULL
        )),
        line -> line IS NOT NULL
    )
"""

_FINGERPRINT_KEY = ["fingerprint", "single"]
_RUN_KEY = ["run_hash", "run_check"]


@dataclass(frozen=True)
class LineDedup:
    """A run of lines is worth deleting if it has ``min_lines`` lines or ``min_chars`` characters.

    So is a single line of any length that ``min_documents`` documents have: it is boilerplate.
    Blank lines neither count nor interrupt a run. Other lines are compared as they stand.
    """

    min_lines: int = 3
    min_chars: int = 200
    min_documents: int = 3

    def report(self, docs: DataFrame) -> DataFrame:
        """Give each row's ``doc_id``, ``n_lines``, ``n_removed``, ``removed_lines`` and ``text``.

        A line goes if it lies in a run worth deleting that also starts earlier: in a document with
        a smaller id, or further up in the same one. So the first copy of every line stays. Lines
        are numbered from 0, and texts of any length are read whole.

        A null text has no lines and stays null; an empty one has one line and stays. Rows without
        an id come last, and a hash of the text orders different texts with one id. Repeated rows
        are one document and get the same result. Other columns are ignored. An empty table gives
        an empty result.
        """
        breaks = "octet_length(row.text) - octet_length(replace(row.text, '\\n'))"
        return self._edited(docs).selectExpr(
            "row.doc_id",
            f"bigint(nvl({breaks} + 1, 0)) AS n_lines",
            "bigint(size(removed_lines)) AS n_removed",
            "removed_lines",
            "text",
        )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """The rows with their ``text`` as in :meth:`report`, less those that lost all their words.

        If there is a column ``n_chars``, it follows a changed text. Others stay as they were.
        """
        changed = "size(removed_lines) > 0"
        row = col("row").withField("text", col("text"))
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", expr(f"IF({changed}, length(text), row.n_chars)")
            )
        left = self._edited(docs).filter(
            f"NOT {changed} OR {_NON_BLANK_SQL.format('text')}"
        )
        return left.select(row.alias("row")).select("row.*")

    def _edited(self, docs: DataFrame) -> DataFrame:
        staying = "array_except(sequence(0, size(lines) - 1), removed)"
        shortened = f"array_join(transform({staying}, number -> lines[number]), '\\n')"
        lines = "IF(removed IS NULL, NULL, split(string(row.text), '\\n')) AS lines"
        return (
            shuffle_join(
                wrap_with_key(docs), self._removed_lines(docs), DOCUMENT_KEY, "left"
            )
            .selectExpr("row", "removed", lines)
            .selectExpr(
                "row",
                "nvl(removed, array()) AS removed_lines",
                f"IF(removed IS NULL, row.text, {shortened}) AS text",
            )
        )

    @releases_scratch
    def _removed_lines(self, docs: DataFrame) -> DataFrame:
        """The numbers of the ``removed`` lines, for each document that has some."""
        lines = store(docs.select(*key_columns(), expr(_LINES_SQL).alias("lines")))
        later = self._in_later_runs(lines)
        return store(
            later.groupBy(*DOCUMENT_KEY).agg(
                expr("sort_array(collect_set(number)) AS removed")
            )
        )

    def _in_later_runs(self, lines: DataFrame) -> DataFrame:
        """The document and ``number`` of every line in a run worth deleting that starts earlier."""
        singles = lines.selectExpr(*DOCUMENT_KEY, "explode(lines) AS line").selectExpr(
            *DOCUMENT_KEY,
            "line.hash AS fingerprint",
            "0 AS at",
            "array(line) AS around",
            "true AS single",
        )
        winnowed = store(self._fingerprints(lines)).selectExpr("*", "false AS single")
        positions = winnowed.union(singles)
        repeated = (
            positions.groupBy(*_FINGERPRINT_KEY)
            .agg(
                count("*").alias("copies"),
                count_distinct(*DOCUMENT_KEY).alias("documents"),
            )
            .filter(f"copies > 1 AND (NOT single OR documents >= {self.min_documents})")
            .select(*_FINGERPRINT_KEY)
        )
        runs = store(self._extended(skew_join(positions, repeated, _FINGERPRINT_KEY)))
        place = struct(*DOCUMENT_KEY, "first_line")
        earliest = runs.groupBy(*_RUN_KEY).agg(F.min(place).alias("earliest"))
        return (
            skew_join(runs, earliest, _RUN_KEY)
            .filter(place > col("earliest"))
            .select(
                *DOCUMENT_KEY,
                explode(sequence("first_line", "last_line")).alias("number"),
            )
        )

    def _fingerprints(self, lines: DataFrame) -> DataFrame:
        """Each selected line, which is at index ``at`` among the lines ``around`` it."""
        reach = self._longest_run - 1
        least_of_window = f"""
            aggregate(
                slice(lines, start + 1, {self.min_lines}),
                named_struct('size', 0, 'chars', 0L, 'hash', first.hash, 'at', start),
                (seen, line) -> IF(seen.chars >= {self.min_chars}, seen, named_struct(
                    'size', seen.size + 1,
                    'chars', seen.chars + line.chars,
                    'hash', least(seen.hash, line.hash),
                    'at', IF(line.hash <= seen.hash, start + seen.size, seen.at)
                )),
                seen -> IF({self._worth_deleting("seen.size", "seen.chars")}, seen.at, NULL)
            )
        """
        selected = (
            f"array_distinct(transform(lines, (first, start) -> {least_of_window}))"
        )
        with_surroundings = f"""
            transform(filter({selected}, at -> at IS NOT NULL), at -> named_struct(
                'fingerprint', lines[at].hash,
                'at', least(at, {reach}),
                'around', slice(
                    lines, greatest(at - {reach}, 0) + 1, least(at, {reach}) + {reach + 1}
                )
            ))
        """
        return lines.selectExpr(*DOCUMENT_KEY, f"inline({with_surroundings})")

    def _extended(self, positions: DataFrame) -> DataFrame:
        """Every short run worth deleting that holds a position."""
        furthest = f"least(first + {self._longest_run}, size(around)) - 1"
        chars = "aggregate(run.chars, 0L, (total, chars) -> total + chars)"
        return (
            positions.selectExpr("*", "explode(sequence(0, at)) AS first")
            .selectExpr("*", f"explode(sequence(at, {furthest})) AS last")
            .selectExpr(
                *DOCUMENT_KEY,
                "single",
                "slice(around, first + 1, last - first + 1) AS run",
            )
            .filter(f"single OR {self._worth_deleting('size(run)', chars)}")
            .selectExpr(
                *DOCUMENT_KEY,
                "xxhash64(run.hash) AS run_hash",
                "hash(run.check) AS run_check",
                "run[0].number AS first_line",
                "element_at(run, -1).number AS last_line",
            )
        )

    @property
    def _longest_run(self) -> int:
        """A longer match is a chain of overlapping runs this long, each with a fingerprint."""
        return max(self.min_lines, 2)

    def _worth_deleting(self, lines: str, chars: str) -> str:
        return f"({lines} >= {self.min_lines} OR {chars} >= {self.min_chars})"
