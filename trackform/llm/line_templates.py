"""Remove boilerplate lines whose template recurs across documents, such as footers and log lines.

Lines are parsed with a fixed-depth tree, as in Drain (He et al., "Drain: An Online Log Parsing
Approach with Fixed Depth Tree", 2017). Tokens containing a digit are masked. A line's token count
and leading tokens determine its leaf. Similar lines in a leaf share a template, whose variable
fields are the positions where they differ.

Drain compares each line with the leaf's existing templates, which is order-dependent and requires
processing a whole leaf in one task. Here the tokens after the leading ones are split into a few
zones, and lines are similar if they differ only within some of the zones. Each line can therefore
generate its candidate templates independently, and Spark counts them. The result does not depend on
row order or scale.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trackform.errors import InputError
from trackform.llm.documents import DOC_KEY, key_columns, left_join_on_doc_key
from trackform.llm.staging import join_back, stage

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_MAX_ZONE_COMBINATIONS = 63


@dataclass(frozen=True)
class TemplateTree:
    """Settings for extracting line templates and deciding which ones recur.

    A template treats up to ``variable_zones`` of the ``zones`` as variable. Its fixed, unmasked
    tokens must make up at least ``similarity`` of the fixed and variable tokens combined, and must
    include one after the ``leading_tokens``. A template is recurring if at least ``min_documents``
    documents contain a matching line.
    """

    leading_tokens: int = 2
    zones: int = 5
    variable_zones: int = 2
    similarity: float = 0.6
    min_documents: int = 10

    def choices(self) -> list[frozenset[int]]:
        """Return every combination of zones that a template may treat as variable."""
        sizes = range(self.variable_zones + 1)
        zone_sets = [
            frozenset(combo)
            for n in sizes
            for combo in combinations(range(self.zones), n)
        ]
        if (
            not 0 <= self.variable_zones < self.zones
            or len(zone_sets) > _MAX_ZONE_COMBINATIONS
        ):
            raise InputError(
                f"A zone must stay fixed, in at most {_MAX_ZONE_COMBINATIONS} ways"
            )
        return zone_sets


def _tokenize_line(line: Column) -> Column:
    """Tokenize a line, masking tokens with digits unless no letters would remain (numeric rows)."""
    masked = regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    line = when(line.rlike("[0-9]") & masked.rlike(r"\p{L}"), masked).otherwise(line)
    return regexp_extract_all(line, lit(r"\S+"), 0)


def _explode_lines(docs: DataFrame) -> DataFrame:
    # Compute the key in a single-row generator so the text is hashed per document, not per line.
    keyed = docs.select(inline(array(struct(*key_columns()))), "text")
    lines = keyed.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(r"\S"))
    return lines.select(
        *DOC_KEY, "line_no", _tokenize_line(col("line")).alias("tokens")
    )


def _parse_lines(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute each line's leaf and the hash, token count and unmasked token count of its zones."""
    n_trailing = greatest(size("tokens") - tree.leading_tokens, lit(0))

    def slice_zone(index: Column) -> Column:
        start, end = (
            floor(n_trailing * n / tree.zones).cast("int") for n in (index, index + 1)
        )
        return F.slice("tokens", tree.leading_tokens + start + 1, end - start)

    def count_unmasked(tokens: Column) -> Column:
        unmasked = array_remove(tokens, WILDCARD)
        return size(when(array_contains(tokens, WILDCARD), unmasked).otherwise(tokens))

    def summarise_zone(tokens: Column) -> Column:
        fields = {
            "hash": xxhash64(tokens),
            "size": size(tokens),
            "n_fixed": count_unmasked(tokens),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    prefix = F.slice("tokens", 1, tree.leading_tokens)
    return lines.select(
        *DOC_KEY,
        "line_no",
        xxhash64(size("tokens"), prefix).alias("leaf"),
        count_unmasked(prefix).alias("n_fixed"),
        transform(
            transform(lit(list(range(tree.zones))), slice_zone), summarise_zone
        ).alias("zones"),
    )


def _hash_templates(parsed: DataFrame, tree: TemplateTree) -> DataFrame:
    """Hash each line's most general templates, which subsume its more specific ones."""
    zone_sets = tree.choices()

    def get_zone_fields(name: str, indices: Iterable[int]) -> list[Column]:
        return [col("zones")[index][name] for index in sorted(indices)]

    def is_allowed(variable_zones: frozenset[int]) -> Column:
        if not variable_zones:
            return lit(True)
        n_fixed_trailing = sum(
            get_zone_fields("n_fixed", set(range(tree.zones)) - variable_zones)
        )
        n_fixed = n_fixed_trailing + col("n_fixed")
        n_variable = sum(get_zone_fields("size", variable_zones))
        return (n_fixed_trailing > 0) & (
            n_fixed >= tree.similarity * (n_fixed + n_variable)
        )

    def hash_template(index: int, variable_zones: frozenset[int]) -> Column:
        superset_mask = sum(
            1 << n for n, other in enumerate(zone_sets) if variable_zones <= other
        )
        is_most_general = col("allowed").bitwiseAND(superset_mask) == 1 << index
        fixed_hashes = get_zone_fields("hash", set(range(tree.zones)) - variable_zones)
        return when(is_most_general, xxhash64("leaf", lit(index), *fixed_hashes))

    allowed_mask = sum(
        is_allowed(zones).cast("long") * (1 << n) for n, zones in enumerate(zone_sets)
    )
    templates = array_compact(
        array(*(hash_template(*item) for item in enumerate(zone_sets)))
    )
    parsed = parsed.withColumn("allowed", allowed_mask)
    return parsed.select(*DOC_KEY, "line_no", templates.alias("templates"))


def _find_recurring_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``lines``, ``n_documents`` and ``first_id`` per document and recurring template."""
    parsed = stage(_parse_lines(_explode_lines(docs), tree), "parsed-lines")
    frequent_leaves = (
        parsed.groupBy("leaf")
        .count()
        .filter(col("count") >= tree.min_documents)
        .select("leaf")
    )
    matches = _hash_templates(
        join_back(parsed, frequent_leaves, "leaf", [*DOC_KEY, "line_no"]), tree
    )
    # Group by document before exploding the templates, so each document counts once per template.
    matches = matches.groupBy(*DOC_KEY).agg(
        collect_set(struct("line_no", "templates")).alias("fits")
    )
    matches = matches.select(*DOC_KEY, inline("fits")).withColumn(
        "template", explode("templates")
    )
    matches = matches.groupBy(*DOC_KEY, "template").agg(
        collect_list("line_no").alias("lines")
    )
    matches = stage(matches, "line-templates")

    aggregates = count("*").alias("n_documents"), F.min("doc_id").alias("first_id")
    recurring = matches.groupBy("template").agg(*aggregates)
    recurring = recurring.filter(col("n_documents") >= tree.min_documents)
    return join_back(matches, recurring, "template", DOC_KEY)


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), *, keep_first: bool = False
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, and append ``dropped_lines``.

    Lines are split on line feeds and numbered from 0. Blank lines and lines that repeat only within
    one document are always kept. With ``keep_first``, a template's lines are kept in the matching
    document with the smallest id (nulls last), so one copy of a heavily duplicated text remains.
    Null text stays null. Rows with the same id and text count as one document, but all of them are
    returned.
    """
    matches = _find_recurring_lines(docs, tree)
    if keep_first:
        matches = matches.filter(~col("doc_id").eqNullSafe(col("first_id")))
    by_doc = matches.select(*DOC_KEY, explode("lines").alias("line_no")).groupBy(
        *DOC_KEY
    )
    dropped = by_doc.agg(sort_array(collect_set("line_no")).alias("dropped_lines"))

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped_lines")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    # Wrap in a one-element array so the text is split once, rather than once per kept line.
    cleaned_text = transform(array(split("text", "\n")), rebuild_text)[0]
    output_columns = {
        "text": when(col("dropped_lines").isNull(), col("text")).otherwise(
            cleaned_text
        ),
        "dropped_lines": coalesce("dropped_lines", array().cast("array<int>")),
    }
    return left_join_on_doc_key(docs, dropped).withColumns(output_columns)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``(template, n_documents)`` for reviewing what :func:`drop_template_lines` removes.

    Each line is assigned to the most frequent template it matches. Token positions that differ
    between a template's lines, or that contain a digit, are shown as ``<*>``.
    """
    matches = _find_recurring_lines(docs, tree).withColumn("line_no", explode("lines"))
    most_frequent = F.max(struct("n_documents", "template")).alias("best")
    best_matches = matches.groupBy(*DOC_KEY, "line_no").agg(most_frequent)
    lines = _explode_lines(docs).select(
        struct(*DOC_KEY, "line_no").alias("line"), "tokens"
    )
    lines = lines.join(
        best_matches.select(struct(*DOC_KEY, "line_no").alias("line"), "best"), "line"
    )
    tokens = lines.select("best", posexplode("tokens").alias("place", "token"))
    merged_token = when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    template_tokens = tokens.groupBy("best", "place").agg(merged_token.alias("token"))
    sorted_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    templates = template_tokens.groupBy("best").agg(
        array_join(sorted_tokens, " ").alias("template")
    )
    return templates.select("template", "best.n_documents")
