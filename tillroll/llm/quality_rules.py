"""Filter low-quality documents with a cascade of rules that short-circuits on the first rejection.

Each rule's cost and selectivity are measured on a sample, and the rules are ordered by rejections per unit cost
(Babu et al. 2004). The ordering is only an optimization: a document is kept if and only if no rule rejects it.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, struct

from tillroll.llm.core.documents import sanitized_text, with_struct_fields

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Common abusive terms in English, for use with ``blocklist_rule``.
DEFAULT_BLOCKLIST = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?\"'()"
_WINDOW_WORDS = 5
_LETTERLESS_WORD_PATTERN = re.compile(rb"\s[^\sA-Za-z\x80-\xff]+(?!\S)")


class TextMeasures:
    """Metrics of one UTF-8 text for use by quality rules, computed lazily and cached."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, _WHITE_SPACE).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, _SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by five-word windows that occur more than once in the text."""
        windows = list(zip(*(self.words[offset:] for offset in range(_WINDOW_WORDS))))
        counts = Counter(windows)
        if len(counts) == len(windows):
            return 0
        starts = [start for start, window in enumerate(windows) if counts[window] > 1]
        return _WINDOW_WORDS + sum(
            min(_WINDOW_WORDS, next_start - start)
            for start, next_start in zip(starts, starts[1:])
        )


class QualityRule(NamedTuple):
    name: str
    rejects: Callable[[TextMeasures], bool]


class RuleEstimate(NamedTuple):
    """A rule's mean cost and its rejection rate among the sampled documents that passed all earlier rules."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def blocklist_rule(
    terms: Iterable[str], min_hits: int = 2, max_fraction: float = 0.005
) -> QualityRule:
    """Build a rule that rejects a text if ``terms`` match at least ``min_hits`` and over ``max_fraction`` of its words."""
    blocked_terms = frozenset(term.lower().encode() for term in terms)

    def rejects(text: TextMeasures) -> bool:
        hits = sum(
            map(
                blocked_terms.__contains__,
                text.text.lower().translate(None, _PUNCTUATION).split(),
            )
        )
        return hits >= min_hits and hits > max_fraction * text.n_words

    return QualityRule("blocked_words", rejects)


DEFAULT_RULES = (
    QualityRule("too_few_words", lambda text: text.n_words < 10),
    QualityRule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    QualityRule(
        "odd_word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 12 * text.n_words,
    ),
    QualityRule("many_symbols", lambda text: 10 * text.n_symbols > text.n_words),
    QualityRule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    QualityRule(
        "few_letters",
        lambda text: 2 * len(_LETTERLESS_WORD_PATTERN.findall(b" " + text.text))
        > text.n_words,
    ),
    QualityRule(
        "shouting", lambda text: 2 * sum(map(bytes.isupper, text.words)) > text.n_words
    ),
    QualityRule(
        "stuttering",
        lambda text: 3 * sum(map(bytes.__eq__, text.words, text.words[1:]))
        > text.n_words,
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> list[RuleEstimate]:
    """Return the rules in execution order, after profiling each on about ``sample_rows`` random documents.

    Each step greedily picks the rule with the most rejections per unit cost among the remaining documents, so a
    rule that is redundant with an earlier one moves to the end. Ties go to the cheaper rule.
    """

    @arrow_udf("array<struct<rejects: boolean, nanoseconds: bigint>>")
    def profile_rules(texts: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"rejects": pa.bool_(), "nanoseconds": pa.int64()})
        )
        return pa.array(
            [[_time_rule(rule, text.as_py()) for rule in rules] for text in texts],
            result_type,
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    profiled = sample.select(
        profile_rules(sanitized_text().cast("binary")).alias("trials")
    )
    elapsed_ns = array(
        *(F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules)))
    )
    by_outcome = profiled.groupBy(col("trials.rejects").alias("rejects"))
    remaining_groups = by_outcome.agg(
        count("*").alias("docs"), elapsed_ns.alias("spent")
    ).collect()

    sample_count = max(1, sum(group.docs for group in remaining_groups))
    costs = {
        i: max(1, sum(group.spent[i] for group in remaining_groups) / sample_count)
        for i in range(len(rules))
    }
    cascade = []
    while costs:
        rejection_counts = {
            i: sum(group.docs for group in remaining_groups if group.rejects[i])
            for i in costs
        }
        best_index = max(
            costs, key=lambda i: (rejection_counts[i] / costs[i], -costs[i])
        )
        rejection_rate = rejection_counts[best_index] / max(
            1, sum(group.docs for group in remaining_groups)
        )
        cascade.append(
            RuleEstimate(rules[best_index], costs.pop(best_index), rejection_rate)
        )
        remaining_groups = [
            group for group in remaining_groups if not group.rejects[best_index]
        ]
    return cascade


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the requested ``measures``, which are computed for every document.

    ``rejected_by`` is the first rule in the cascade to reject the document. If several rules would reject it, the
    value depends on the measured costs and can differ between runs; all other output is deterministic.

    Each row is evaluated independently on its full text, regardless of ID or length, so duplicate rows get the
    same result. Null and empty texts have all measures equal to zero and are rejected by the default rules. Other
    columns and empty input follow the package conventions.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, sample_rows)]
    output_columns = [*measures, "kept", "rejected_by"]

    def evaluate_text(text: bytes) -> tuple:
        text_measures = TextMeasures(text)
        rejected_by = next(
            (rule.name for rule in cascade if rule.rejects(text_measures)), None
        )
        return (
            *(getattr(text_measures, name) for name in measures),
            rejected_by is None,
            rejected_by,
        )

    @arrow_udf(
        ", ".join(
            [
                *(f"{name} bigint" for name in measures),
                "kept boolean, rejected_by string",
            ]
        )
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        result_type = pa.struct(
            zip(
                output_columns, [*[pa.int64()] * len(measures), pa.bool_(), pa.string()]
            )
        )
        return pa.array([evaluate_text(text.as_py()) for text in texts], result_type)

    # Mark the UDF nondeterministic so the optimizer does not inline it into a later filter and run it twice per row.
    return with_struct_fields(
        docs,
        evaluate_batch.asNondeterministic()(sanitized_text().cast("binary")),
        output_columns,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return the rows that ``apply_quality_rules`` keeps, with all their original columns."""
    packed = docs.select("text", struct("*").alias("original"))
    return (
        apply_quality_rules(packed, rules, sample_rows=sample_rows)
        .filter("kept")
        .select("original.*")
    )


def _time_rule(rule: QualityRule, text: bytes) -> tuple[bool, int]:
    text_measures = TextMeasures(text)
    start = time.thread_time_ns()
    return bool(rule.rejects(text_measures)), time.thread_time_ns() - start
