"""Remove boilerplate lines, including lines that differ only in a date, a count or a name.

Lines are parsed like log messages, using a fixed-depth parse tree (Drain; He et al., 2017): the first level is the
token count and the following levels are the leading tokens. Within a leaf, tokens that a line shares with most similar
lines are constants and the rest become ``<*>``. Frequency counts replace Drain's incremental merging, so the templates
do not depend on row order. A template that recurs across documents is boilerplate.

A template has at most k free variables, so if a line's tokens are split into k + 1 segments, at least one segment is
entirely constant. Only lines with a recurring segment are parsed token by token; all other lines are shuffled as just
a few hashes. No leaf is ever collected into a single task, and only built-in SQL functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.corpus import text_hash_key, unpack_row, text_or_empty, join_results
from clickloom.plans.lookup import lookup_join
from clickloom.plans.storage import ScratchTable, materialize

WILDCARD = "<*>"

# Tokens that contain a digit or look like an email address or URL are masked as variables up front.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for the parse tree and template extraction.

    A template is boilerplate if it appears in at least ``min_documents`` distinct texts. At least
    ``min_constant_share`` of its tokens are constant. Excluding regex-masked tokens, it has at most ``max_variables``
    variables, and none unless more than ``leading_tokens`` constants remain.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    min_constant_share: float = 0.5
    max_variables: int = 3

    def __post_init__(self):
        if self.min_documents < 2 or min(self.leading_tokens, self.max_variables) < 0:
            raise ValueError(
                "min_documents must be 2 or more, and leading_tokens and max_variables 0 or more"
            )
        if not 0 < self.min_constant_share <= 1:
            raise ValueError(
                f"min_constant_share must be above 0 and at most 1, not {self.min_constant_share}"
            )


@dataclass(frozen=True)
class Boilerplate:
    """A corpus's recurring ``templates`` (``template_id``, ``template``, ``documents``) and their matching lines."""

    docs: DataFrame
    templates: DataFrame
    lines: DataFrame

    @classmethod
    def find(
        cls, docs: DataFrame, config: TemplateConfig = TemplateConfig()
    ) -> Boilerplate:
        """Find recurring line templates. Lines are split on line feeds, and tokens on ASCII whitespace.

        Rows with identical text count as one document regardless of id, so duplicates of a page do not cause the whole
        page to be treated as boilerplate. Blank lines and empty input produce no templates.
        """
        line_hashes = ScratchTable(_hash_line_ngrams(docs, config), "lines")
        candidates = materialize(_find_candidate_lines(line_hashes.rows, config))
        line_hashes.drop()
        variant_templates = materialize(
            _derive_templates(
                materialize(_aggregate_line_variants(docs, candidates, config)), config
            )
        )
        lines = lookup_join(candidates, variant_templates.drop("template"), ["wording"])
        first_doc_key = F.min(struct(isnull("first_id"), "first_id", "key"))["key"]
        recurring = materialize(
            lines.groupBy("template_id")
            .agg(
                count_distinct("key").alias("documents"), first_doc_key.alias("keeper")
            )
            .filter(col("documents") >= config.min_documents)
        )
        distinct_templates = variant_templates.drop("wording").dropDuplicates(
            ["template_id"]
        )
        templates = distinct_templates.join(recurring.drop("keeper"), "template_id")
        return cls(
            docs,
            templates,
            lookup_join(lines, recurring, ["template_id"]).filter(
                "documents IS NOT NULL"
            ),
        )

    def remove(self, keep_first: bool = False, report: bool = True) -> DataFrame:
        """Remove boilerplate lines from ``text``. With ``report``, add ``n_lines`` and the zero-based ``dropped_lines``.

        With ``keep_first``, each template is retained in the text with the smallest id (nulls last), so the corpus
        loses no content. Identical texts stay identical, null texts stay null, and a text that loses every line
        becomes empty. No rows are dropped.
        """
        lines = self.lines.filter("key != keeper") if keep_first else self.lines
        dropped_lines = materialize(
            lines.groupBy("key").agg(sort_array(collect_list("line")).alias("dropped"))
        )
        joined = join_results(self.docs, text_hash_key(), dropped_lines).withColumns(
            {
                "lines": split(col("row.text").cast("string"), "\n"),
                "dropped": coalesce("dropped", array()),
            }
        )
        kept_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
        output_columns = {
            "text": expr(
                f"IF(size(dropped) = 0, CAST(row.text AS STRING), array_join({kept_lines_sql}, '\\n'))"
            )
        }
        if report:
            output_columns |= {
                "n_lines": zeroifnull(array_size("lines")),
                "dropped_lines": col("dropped"),
            }
        return unpack_row(joined, output_columns)


def _tokenize_line(line: Column, config: TemplateConfig) -> Column:
    """Tokenize a line, masking tokens that match the variable pattern unless that leaves too few constants."""

    def split_tokens(text: Column) -> Column:
        # Splitting on a single literal character avoids the regex engine.
        return array_remove(split(text, " "), "")

    masked = split_tokens(regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD))
    has_variables = line.rlike("[0-9@]") | line.contains("://")
    has_enough_constants = size(
        array_remove(masked, WILDCARD)
    ) >= config.min_constant_share * size(masked)
    return when(has_variables & has_enough_constants, masked).otherwise(
        split_tokens(line)
    )


def _split_normalized_lines(text: Column) -> Column:
    return split(regexp_replace(text, r"[\t\x0B\f\r]", " "), "\n")


def _leaf_key(tokens: Column, config: TemplateConfig) -> Column:
    return xxhash64(size(tokens), F.slice(tokens, 1, config.leading_tokens))


def _hash_line_ngrams(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return each distinct text's ``key``, its smallest id, and the segment hashes for each of its ``lines``."""

    def hash_segments(tokens: Column) -> Column:
        num_remaining = greatest(size(tokens) - config.leading_tokens, lit(1))
        num_segments = least(num_remaining, lit(config.max_variables + 1))

        def hash_segment(index: Column) -> Column:
            start, end = (
                floor(boundary * num_remaining / num_segments).cast("int")
                for boundary in (index, index + 1)
            )
            segment = F.slice(tokens, config.leading_tokens + start + 1, end - start)
            return xxhash64(_leaf_key(tokens, config), index, segment)

        return when(
            size(tokens) > 0,
            transform(sequence(lit(0), num_segments - 1), hash_segment),
        ).otherwise(array())

    lines = transform(
        transform(
            _split_normalized_lines(text_or_empty()),
            lambda line: _tokenize_line(line, config),
        ),
        hash_segments,
    )
    texts = docs.select(text_hash_key().alias("key"), "doc_id", lines.alias("lines"))
    return texts.groupBy("key").agg(
        F.min("doc_id").alias("first_id"), first("lines").alias("lines")
    )


def _find_candidate_lines(line_hashes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return ``key``, ``first_id``, ``line`` index and token hash (``wording``) for lines with a recurring segment."""
    segment_counts = (
        line_hashes.select(explode(array_distinct(flatten("lines"))).alias("run"))
        .groupBy("run")
        .count()
    )
    recurring = materialize(segment_counts.filter(col("count") >= config.min_documents))
    lines = line_hashes.select(
        "key", "first_id", posexplode("lines").alias("line", "runs")
    )
    segments = lines.select(
        "key",
        "first_id",
        "line",
        xxhash64("runs").alias("wording"),
        explode("runs").alias("run"),
    )
    return (
        lookup_join(segments, recurring, ["run"])
        .filter("count IS NOT NULL")
        .drop("run", "count")
        .distinct()
    )


def _aggregate_line_variants(
    docs: DataFrame, candidates: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return one row per line variant (``wording``) with its ``documents`` count, ``leaf`` key and ``tokens``."""
    first_occurrences = candidates.groupBy("wording", "key").agg(
        F.min("line").alias("line")
    )
    representative_lines = materialize(
        first_occurrences.groupBy("wording")
        .agg(
            count("*").alias("documents"), F.min(struct("key", "line")).alias("source")
        )
        .groupBy(col("source.key").alias("key"))
        .agg(
            collect_list(struct("wording", "documents", "source.line")).alias("wanted")
        )
    )
    texts = join_results(
        docs.select("text"), text_hash_key(), representative_lines
    ).filter("wanted IS NOT NULL")

    def tokenize_variants(lines: Column) -> Column:
        return transform(
            "wanted",
            lambda variant: variant.withField(
                "tokens", _tokenize_line(lines[variant["line"]], config)
            ),
        )

    # Wrapping the lines in a single-element array binds them to a lambda variable, so each text is split only once.
    tokenized = transform(
        array(_split_normalized_lines(col("row.text"))), tokenize_variants
    )[0]
    variants = texts.select(inline(tokenized)).drop("line").dropDuplicates(["wording"])
    return variants.withColumn("leaf", _leaf_key(col("tokens"), config))


def _derive_templates(variants: DataFrame, config: TemplateConfig) -> DataFrame:
    """Derive the ``template`` for each line variant (``wording``).

    A token's support is the number of documents that have it at the same position in the same leaf. If k tokens must
    stay constant, the line's ``level`` is its k-th highest support. Tokens with at most half that support are variables.
    """
    tokens = variants.select(
        "wording", "documents", "leaf", posexplode("tokens").alias("place", "token")
    )
    keyed_tokens = tokens.withColumn("cell", xxhash64("leaf", "place", "token"))
    token_support = materialize(
        keyed_tokens.groupBy("cell").agg(F.sum("documents").alias("support"))
    )
    min_constants = greatest(
        ceil(config.min_constant_share * size("cells")).cast("int"),
        size("ranked") - config.max_variables,
        lit(config.leading_tokens + 1),
    )
    template_tokens_sql = f"zip_with(cells, levels, (cell, level) -> IF(2 * cell.support > level, cell.token, '{WILDCARD}'))"
    return (
        lookup_join(keyed_tokens, token_support, ["cell"])
        .groupBy("wording")
        .agg(
            sort_array(collect_list(struct("place", "token", "support"))).alias("cells")
        )
        .withColumn(
            "ranked",
            expr(
                f"sort_array(filter(cells, cell -> cell.token != '{WILDCARD}').support, false)"
            ),
        )
        .withColumn("level", get("ranked", least(min_constants, size("ranked")) - 1))
        .withColumn("levels", array_repeat("level", size("cells")))
        .select("wording", array_join(expr(template_tokens_sql), " ").alias("template"))
        .withColumn("template_id", xxhash64("template"))
    )
