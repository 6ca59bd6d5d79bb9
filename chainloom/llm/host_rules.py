"""Quality rules for documents and for the hosts that they come from, in built-in functions only.

Each document is tested against a few rules, and the failures are counted by host. A host with
three documents says little, so its failure rate is shrunk towards a beta prior that is fitted to
all hosts. A host whose shrunk rate is still high loses its other documents too.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_samp,
    when,
)

from chainloom.llm.frames import (
    WORD_PATTERN,
    row_key,
    store,
    clean_text_column,
    exclude_by_row_key,
)
from chainloom.operators.placement import broadcast_if_small

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

# The prior counts as at least and at most so many documents.
PRIOR_STRENGTHS = 2.0, 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """The limits of the rules. Reaching a limit passes; going beyond it fails."""

    min_words: int = 10
    max_repeat_percent: int = 20
    """Of the words, those in five-word windows that the text has twice."""
    max_symbol_percent: int = 25
    """Symbols per hundred words."""
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once; Catalyst would inline it into every lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _sliding_windows(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    return transform(
        starts, lambda at: concat_ws(" ", F.slice(words, at, WINDOW_WORDS))
    )


def _find_duplicate_starts(ordered: Column) -> Column:
    def has_twin(item: Column, at: Column) -> Column:
        return item["words"].isin(
            get(ordered, at - 1)["words"], get(ordered, at + 1)["words"]
        )

    return sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    # The last window has no next one, and ``least`` skips that null.
    added = transform(
        starts, lambda start, at: least(get(starts, at + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _count_repeated_words(windows: Column) -> Column:
    placed = transform(
        windows, lambda text, at: struct(text.alias("words"), at.alias("start"))
    )
    starts = _let(sort_array(placed), _find_duplicate_starts)
    return when(
        _count_duplicates(windows) > 0, _let(starts, _count_covered_words)
    ).otherwise(0)


def compute_text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules need, from one non-null text and without a shuffle."""

    def counts(words: Column, lines: Column) -> Column:
        repeated = when(
            size(words) > WINDOW_WORDS,
            _let(_sliding_windows(words), _count_repeated_words),
        )
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": repeated.otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(
        all_words, lambda words: _let(worded_lines, lambda lines: counts(words, lines))
    )


def evaluate_quality_rules(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds(), host: str = "source"
) -> DataFrame:
    """Each row's ``key``, ``host`` and counts, and whether it ``failed`` any rule.

    ``base_failed`` stands for the first two rules alone: too few words, or too many repeated ones.
    """

    def above(part: str, percent: int, whole: str) -> Column:
        return 100 * col(part) > percent * col(whole)

    # As a generator, the struct is computed once, however many of its fields later steps use.
    counted = docs.select(
        row_key(docs).alias("key"),
        docs[host].cast("string").alias("host"),
        inline(array(compute_text_statistics(clean_text_column(docs)))),
    )
    too_short = col("n_words") < rules.min_words
    base_failed = too_short | above(
        "n_repeat_words", rules.max_repeat_percent, "n_words"
    )
    failed = (
        base_failed
        | above("n_symbols", rules.max_symbol_percent, "n_words")
        | above("n_dup_lines", rules.max_dup_line_percent, "n_lines")
    )
    return counted.withColumns({"base_failed": base_failed, "failed": failed})


def _estimate_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """The mean and strength (alpha + beta) of the hosts' true rates, by the method of moments.

    Observed rates vary by ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where
    ``noise`` is the average of one over the hosts' sizes.
    """
    rate = col("n_failed") / col("n_docs")
    moments = hosts.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs")))
    mean, variance, noise = moments.first()
    weakest, strongest = PRIOR_STRENGTHS
    excess = variance / (mean * (1 - mean)) - noise if variance else 0
    strength = (1 - noise) / excess - 1 if excess > 0 else strongest
    return mean or 0.0, min(max(strength, weakest), strongest)


def evaluate_hosts(
    failures: DataFrame, rules: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Each named ``host`` with its shrunk ``host_failure_rate``, and whether it is rejected.

    A host is rejected if that rate is above both the limit and the prior's mean.
    """
    hosts = store(
        failures.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    mean, strength = _estimate_beta_prior(hosts)
    rate = (col("n_failed") + strength * mean) / (col("n_docs") + strength)
    above_prior = col("n_failed") / col("n_docs") > mean
    rejected = above_prior & (rate > rules.max_host_failure_rate)
    return hosts.withColumns({"host_failure_rate": rate, "host_rejected": rejected})


def evaluate_documents(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds(), host: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, :func:`rule_failures`, its host's verdict, ``kept``.

    A document is kept if it fails no rule and its host, named by the column ``host``, is not
    rejected. A null or empty text has no words and fails. A row without a host is judged by the
    rules alone. Repeated rows each count for their host, null ids are passed on, other columns are
    ignored, and an empty table gives no rows.
    """
    failures = store(evaluate_quality_rules(docs, rules, host))
    verdicts = evaluate_hosts(failures, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        failures.join(broadcast_if_small(verdicts), "host", "left")
        .fillna({"host_rejected": False})
        .select("key.doc_id", "*", expr("NOT failed AND NOT host_rejected AS kept"))
    )


def drop_rejected(
    docs: DataFrame, rules: RuleThresholds = RuleThresholds(), host: str = "source"
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge_documents` keeps."""
    return exclude_by_row_key(
        docs, evaluate_documents(docs, rules, host).filter("NOT kept")
    )
