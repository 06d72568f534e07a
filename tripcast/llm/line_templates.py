"""Remove boilerplate lines using templates mined with a fixed-depth parse tree.

This is an order-independent variant of the Drain log parser (He et al., 2017):

1. Tokens containing a digit, ``@`` or ``://`` are treated as variables and masked with ``<*>``.
2. Each line is assigned to a leaf by its token count and leading tokens.
3. Within a leaf, a token's support is the number of lines that have it at the same position. The
   top ``similarity`` fraction of a line's tokens by support, including ties, are kept as constants.
   Masking the remaining tokens produces the line's template.

All steps are implemented as DataFrame expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripcast.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    indices,
    let,
    row_key,
    join_findings,
    with_text,
    extract_words,
)
from tripcast.operators.joins import Lookup, salted_left_join, unique_column_name
from tripcast.sources.workspace import materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*+"


@dataclass(frozen=True)
class TemplateSettings:
    """Tree depth, similarity threshold and document frequency thresholds for template mining.

    Short lines can match by chance, so they must occur in at least ``min_documents`` documents.
    Lines with more than ``short_tokens`` tokens only need two documents, but if most of their
    tokens are variables, this lower threshold requires an exact token match.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5
    short_tokens: int = 50


def _mask_variables(tokens: Column) -> Column:
    return regexp_replace(array_join(tokens, " "), _VARIABLE_TOKEN_PATTERN, WILDCARD)


def _assign_lines_to_leaves(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each line that has tokens, with its tree path hash and minimum document count."""
    lines = docs.select(*row_key(), "text").select(
        *ROW_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokens = col("tokens")
    leaf = xxhash64(
        size(tokens), _mask_variables(F.slice(tokens, 1, settings.leading_tokens))
    )
    is_long = size(tokens) > settings.short_tokens
    min_docs = when(is_long, min(2, settings.min_documents)).otherwise(
        settings.min_documents
    )
    return (
        lines.filter(col("line").rlike(WORD_PATTERN))
        .withColumn("tokens", extract_words(col("line")))
        .select(*lines.columns, leaf.alias("leaf"), min_docs.alias("needed"))
    )


def _line_variants(settings: TemplateSettings) -> Column:
    """Build an array of (``leaf``, ``shape``, ``needed``) structs, one per variant of a line.

    A long line of mostly variables is no more distinctive than a short line once masked, so it
    gets two variants: a masked one with the short-line threshold and a literal one in its own leaf.
    """
    tokens = extract_words(col("line"))
    min_docs = col("needed")
    n_wildcards = regexp_count("shape", lit(re.escape(WILDCARD)))
    masked = struct("leaf", "shape", lit(settings.min_documents).alias("needed"))
    unmasked = array_join(tokens, " ")
    literal = struct(
        xxhash64(unmasked).alias("leaf"), unmasked.alias("shape"), min_docs
    )
    return when(
        (min_docs < settings.min_documents)
        & (n_wildcards > 0)
        & (2 * n_wildcards > size(tokens)),
        array(masked, literal),
    ).otherwise(array(struct("leaf", "shape", min_docs)))


def _find_candidate_lines(docs: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return masked lines from leaves large enough to contain a recurring template."""
    lines = _assign_lines_to_leaves(docs, settings)
    leaves = materialize(lines.select("leaf", "needed"))
    leaf_counts = leaves.groupBy("leaf", "needed").count()
    frequent = materialize(
        leaf_counts.filter(col("count") >= col("needed")).drop("needed")
    )
    candidates = Lookup(frequent, ["leaf"], frequent.count()).attach(
        lines, same_keys=leaves
    )
    tokens = extract_words(col("line"))
    # Leave lines of only variables unmasked, otherwise all numeric rows would match each other.
    shape = let(
        _mask_variables(tokens),
        lambda masked: when(masked.rlike("[^ <*>]"), masked).otherwise(
            array_join(tokens, " ")
        ),
    )
    masked_lines = candidates.filter(col("count").isNotNull()).withColumn(
        "shape", shape
    )
    variants = masked_lines.select(
        *ROW_KEY, "line_no", inline(_line_variants(settings))
    )
    return materialize(variants.withColumn("shape_id", xxhash64("leaf", "shape")))


def _extract_templates(candidates: DataFrame, similarity: float) -> DataFrame:
    """Derive the ``template`` for each distinct masked line (``shape``)."""
    shapes = materialize(candidates.groupBy("shape_id", "leaf", "shape").count())
    tokens = shapes.select(
        "*", posexplode(split("shape", " ")).alias("position", "token")
    )
    slots = tokens.withColumn("slot", xxhash64("leaf", "position", "token"))
    slot_support = (
        slots.groupBy("slot")
        .agg(F.sum("count").alias("support"), count("*").alias("shapes"))
        .filter(col("shapes") > 1)
        .drop("shapes")
    )
    # Tokens unique to one shape default to support 0, which does not change their rank.
    joined = salted_left_join(
        slots.select("shape_id", "position", "slot"), slot_support, ["slot"]
    )
    sorted_by_position = sort_array(collect_list(struct("position", "support")))
    shape_supports = (
        joined.fillna({"support": 0})
        .groupBy("shape_id")
        .agg(sorted_by_position["support"].alias("supports"))
    )
    n_constants = ceil(size("supports") * similarity - 1e-9).cast("int")
    template_tokens = let(
        element_at(sort_array("supports", asc=False), greatest(n_constants, lit(1))),
        lambda min_support: zip_with(
            split("shape", " "),
            "supports",
            lambda token, support: when(support >= min_support, token).otherwise(
                WILDCARD
            ),
        ),
    )
    templates = shapes.join(shape_supports, "shape_id")
    templates = templates.withColumn("template", array_join(template_tokens, " "))
    template_id = xxhash64("leaf", "template").alias("template_id")
    return materialize(templates.select("shape_id", template_id, "template"))


@dataclass(frozen=True)
class LineTemplates:
    """The parsed lines of a corpus, their templates, and the subset of recurring templates."""

    lines: DataFrame
    templates: DataFrame
    recurring: DataFrame

    @classmethod
    def parse(
        cls, docs: DataFrame, settings: TemplateSettings = TemplateSettings()
    ) -> "LineTemplates":
        candidates = _find_candidate_lines(docs, settings)
        templates = _extract_templates(candidates, settings.similarity)
        occurrences = candidates.select(*ROW_KEY, "line_no", "needed", "shape_id")
        lines = materialize(
            salted_left_join(occurrences, templates.drop("template"), ["shape_id"])
        )
        first_doc = F.min(struct(*ROW_KEY)).alias("first")
        min_docs = F.min("needed").alias("needed")
        recurring = (
            lines.groupBy("template_id", *ROW_KEY)
            .agg(min_docs)
            .groupBy("template_id")
            .agg(count("*").alias("n_documents"), first_doc, min_docs)
            .filter(col("n_documents") >= col("needed"))
        )
        return cls(
            lines.drop("shape_id", "needed"), templates, recurring.drop("needed")
        )

    def report(self) -> DataFrame:
        """Return each recurring ``template`` with its document frequency, ``n_documents``."""
        template_texts = self.templates.select("template_id", "template").distinct()
        return self.recurring.join(template_texts, "template_id").select(
            "template", "n_documents"
        )

    def remove_from(
        self,
        docs: DataFrame,
        keep_first: bool = True,
        count_as: str = "n_lines_removed",
    ) -> DataFrame:
        """Remove lines matching recurring templates from the documents passed to ``parse``.

        All rows and columns are returned, with the cleaned ``text`` and the number of removed lines
        in ``count_as``, overwriting any column of that name. With ``keep_first``, each template's
        lines are retained in its lowest ``doc_id``, so a heavily duplicated document is not removed
        entirely. Null ids are treated as 0, and ties are broken by a hash of the text.

        Blank lines are preserved, and null and empty texts are unchanged. Rows with the same id and
        text count as one document and get the same result. There is no text or line length limit.
        """
        joined = salted_left_join(self.lines, self.recurring, ["template_id"])
        boilerplate = joined.filter(col("n_documents").isNotNull())
        if keep_first:
            boilerplate = boilerplate.filter(struct(*ROW_KEY) != col("first"))
        findings = boilerplate.groupBy(*ROW_KEY).agg(
            collect_set("line_no").alias("finding")
        )
        drop_indices = col(temp_col := unique_column_name(docs, "dropped_lines"))
        retained = let(
            split("text", "\n"),
            lambda lines: transform(
                array_except(indices(size(lines)), drop_indices),
                lambda line_no: lines[line_no],
            ),
        )
        text = when(drop_indices.isNull(), col("text")).otherwise(
            array_join(retained, "\n")
        )
        cleaned_docs = with_text(join_findings(docs, findings, temp_col), text)
        n_removed = coalesce(array_size(drop_indices), lit(0)).cast("bigint")
        return cleaned_docs.withColumn(count_as, n_removed).drop(temp_col)
