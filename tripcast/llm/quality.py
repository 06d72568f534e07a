"""Document quality rules with adaptive thresholds per language and source.

Text statistics are computed in a single pass. Quantile sketches of those statistics give outlier
bounds per language and source, which are joined back to the documents. Uses only DataFrame
expressions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripcast.llm import quantiles
from tripcast.llm.documents import (
    WORD_PATTERN,
    indices,
    let,
    text_or_empty,
    extract_words,
)
from tripcast.operators.joins import Lookup
from tripcast.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_WORDS = 3
_POSITION_BITS = 31


class OutlierRule(NamedTuple):
    """Outlier check on ``count / per``. ``slack`` is added to the group's IQR, which can be zero."""

    name: str
    count: str
    per: str
    slack: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


RULES = (
    OutlierRule("word_length", "word_chars", "n_words", slack=0.1, two_sided=True),
    OutlierRule("symbols", "n_symbols", "n_words", slack=0.03),
    OutlierRule("duplicate_lines", "n_dup_lines", "n_lines", slack=0.12),
    OutlierRule("repeated_words", "n_repeat_words", "n_words", slack=0.12),
)


@dataclass(frozen=True)
class QualitySettings:
    """Outlier settings. Bounds lie ``reach`` times the IQR beyond the quartiles (Tukey's fences).

    A (language, source) group with fewer than ``min_group`` texts falls back to the merged sketch
    for its language, or to the corpus-wide sketch if the language also has too few.
    """

    reach: float = 3.0
    min_group: int = 50
    rules: tuple[OutlierRule, ...] = RULES


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key."""
    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        ),
    )


def _repeated_word_count(words: Column) -> Column:
    """Count words covered by repeated n-grams. Candidates are found by hash and verified by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    packed_hashes = transform(
        indices(size(words) - _WINDOW_WORDS + 1),
        lambda start: shiftleft(xxhash64(*ngram_at(start)), _POSITION_BITS).bitwiseOR(
            start
        ),
    )
    candidates = _filter_repeated_keys(
        packed_hashes, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeats = _filter_repeated_keys(
        transform(candidates, unpack_ngram), lambda x: x["text"]
    )
    covered = transform(
        repeats, lambda x: sequence(x["start"], x["start"] + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(covered)))


def compute_text_stats(text: Column) -> Column:
    """Return a struct of :data:`COUNT_COLUMNS` plus ``n_lines``, the number of non-blank lines."""

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _repeated_word_count(words),
            "n_lines": size(lines),
        }
        return struct(
            *[value.cast("bigint").alias(name) for name, value in stats.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _group_id(*columns: str) -> Column:
    """Hash the columns into a group id, treating null as a distinct value."""
    hash_inputs = [expr for name in columns for expr in (col(name), isnull(name))]
    return xxhash64(lit(len(columns)), *hash_inputs)


def _fit_fences(stats_df: DataFrame, settings: QualitySettings) -> Lookup:
    """Compute the bounds ``<rule>_low`` and ``<rule>_high`` per (language, source) ``group``."""
    values_df = stats_df.select(
        _group_id("lang", "source").alias("group"),
        _group_id("lang").alias("language"),
        posexplode(array(*[rule.value() for rule in settings.rules])).alias(
            "rule", "value"
        ),
    )
    sketches_df = materialize(
        quantiles.build_sketches(values_df, ["group", "language", "rule"], "value")
    )
    fallback_scopes = posexplode(array("group", "language", _group_id())).alias(
        "width", "scope"
    )
    scoped_df = sketches_df.select("*", fallback_scopes)
    keys = ["scope", "rule"]
    quartiles_df = quantiles.estimate_quantiles(
        quantiles.merge(scoped_df, keys), keys, {"q1": 0.25, "q3": 0.75}
    )
    eligible_df = (
        scoped_df.select("group", "width", *keys)
        .distinct()
        .join(quartiles_df, keys)
        .filter((col("n") >= settings.min_group) | (col("scope") == _group_id()))
    )
    bounds = []
    for rule_index, rule in enumerate(settings.rules):
        margin = settings.reach * (col("q3") - col("q1") + rule.slack)
        scope_rank = when(col("rule") == rule_index, col("width"))
        lower_bound = col("q1") - margin if rule.two_sided else lit(0.0)
        bounds.append(min_by(lower_bound, scope_rank).alias(f"{rule.name}_low"))
        bounds.append(min_by(col("q3") + margin, scope_rank).alias(f"{rule.name}_high"))
    bounds_df = materialize(eligible_df.groupBy("group").agg(*bounds))
    return Lookup(bounds_df, ["group"], bounds_df.count())


def _apply_quality_rules(
    docs: DataFrame, settings: QualitySettings, *extra_cols: Column
) -> DataFrame:
    nested_df = docs.select(
        *extra_cols,
        "doc_id",
        "lang",
        "source",
        compute_text_stats(text_or_empty()).alias("m"),
    )
    stats_df = materialize(nested_df).select("*", "m.*").drop("m")
    keyed_df = stats_df.withColumn("group", _group_id("lang", "source"))
    with_bounds_df = _fit_fences(stats_df, settings).attach(keyed_df).drop("group")
    violations = [
        when(~r.value().between(col(f"{r.name}_low"), col(f"{r.name}_high")), r.name)
        for r in settings.rules
    ]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = array_compact(array(*violations))
    passed = ~base_failed & (size(failed_rules) == 0)
    result_cols = {
        "base_failed": base_failed,
        "kept": passed,
        "failed_rules": failed_rules,
    }
    return with_bounds_df.withColumns(result_cols)


def assess_documents(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, counts, group bounds and check results.

    ``base_failed`` flags texts with fewer than 50 words, or with more than half of their words in
    repeated trigrams. A row is ``kept`` if it passes that check and ``failed_rules`` is empty.
    Bounds are inclusive.

    Null and empty texts have no words, so they fail. A null language or source forms its own group.
    Duplicate rows are each counted and get the same result. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """
    return _apply_quality_rules(docs, settings)


def keep_good(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that pass :func:`assess_documents`, with all columns unchanged.

    Rows are materialized with their statistics and the bounds are joined onto them, which avoids
    a shuffle to join the results back to the texts.
    """
    return (
        _apply_quality_rules(docs, settings, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )
