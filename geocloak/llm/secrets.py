"""Credential detection and redaction using only built-in DataFrame functions.

A credential often has several parts: an identifier, a secret and an endpoint. Strong patterns are reported
wherever they match. A username, host or random-looking token is inconclusive on its own, so these weak candidates
are reported only when an interval join finds a complementary match nearby in the same scope.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geocloak.llm.expressions import let, prefix_sums
from geocloak.llm.tables import saved, sanitize_text
from geocloak.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A Java regex rule. The span covers the whole match, and is kept if `group` has at least `min_length` characters.

    `clue` is a much cheaper prefilter regex that every match contains.
    """

    name: str
    role: str
    pattern: str
    clue: str = "[:=]"
    group: int = 0
    min_length: int = 1


IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maps each role to the roles it can pair with. An identifier next to an endpoint is not a credential.
COMPLEMENTARY_ROLES = {
    SECRET: [IDENTIFIER, ENDPOINT],
    IDENTIFIER: [SECRET],
    ENDPOINT: [SECRET],
}

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""


def _key_value_pattern(key_pattern: str, value_pattern: str) -> str:
    return f"(?<![A-Za-z0-9])(?i:{key_pattern}){_ASSIGNMENT_OPERATOR}{value_pattern}"


_ASSIGNMENT_PATTERN = rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
# At least 20 base64 characters, including a digit, a lowercase letter and an uppercase letter.
_RANDOM_TOKEN_PATTERN = (
    r"""(?<![^\s"'=:,(])(?=[\w+/-]{20})(?!//)"""
    r"(?=[\w+/-]*?\d)(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])[\w+/-]++={0,2}"
)

STRONG_KINDS = (
    SecretPattern("assign", SECRET, _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}+", clue="AKIA"),
    SecretPattern("hex", SECRET, "[0-9a-f]{24,}+", clue="[0-9a-f]{24}"),
)
WEAK_PATTERNS = (
    SecretPattern(
        "passphrase",
        SECRET,
        _key_value_pattern("pass(?:word|wd|phrase)?|pwd|pin", r"""[^\s"',;\[]{3,}+"""),
    ),
    SecretPattern("random", SECRET, _RANDOM_TOKEN_PATTERN, clue=r"\d"),
    SecretPattern("url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    SecretPattern(
        "account",
        IDENTIFIER,
        _key_value_pattern(
            "user(?:_?name)?|login|account|(?:user|client|key)_?id", r"[\w.@-]++"
        ),
    ),
    SecretPattern(
        "host",
        ENDPOINT,
        _key_value_pattern(
            "host(?:name)?|server|endpoint", r"[\w.-]++(?!://)(?::\d++)?"
        ),
    ),
    SecretPattern(
        "url",
        ENDPOINT,
        r"(?<![a-z0-9+])[a-z][a-z0-9+]*+://(?:[^\s/@]++@)?[\w.-]++(?::\d++)?",
    ),
)
ALL_PATTERNS = STRONG_KINDS + WEAK_PATTERNS

# A scope ends at a blank line or before a section header such as `[staging]`.
_SCOPE_END = SecretPattern("scope_end", "", r"\n[ \t\r]*+(?=[\n\[])", clue=r"\n")

_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, byte_start int, byte_end int>>"
)

# Composite join key that identifies a document even if its id is null or shared with a different text.
_DOCUMENT_KEY_COLUMNS = ["id_key", "text_key"]


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return `doc_id` and an array of detected `spans` for each row of `docs` (`doc_id`, `text`).

    Each span has a `kind`, a `start` and exclusive `end` in code points, and the same offsets in UTF-8 bytes. Spans
    are sorted by start, then by ALL_PATTERNS order. Matches of one kind are leftmost and non-overlapping; matches of
    different kinds may overlap. Complementary matches are linked if they are at most `reach` characters apart.

    Null and empty texts have no spans, and text length is unlimited. Duplicate rows and rows with a null id
    are scanned normally, and empty input gives empty output. Other columns are ignored, regardless of name.
    """
    keyed_df = docs.select("doc_id", *_document_keys())
    joined_df = keyed_df.join(
        _detect_spans(
            _filter_candidate_documents(docs.select("doc_id", "text")), reach
        ),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return joined_df.select(
        "doc_id", F.coalesce("spans", F.array().cast(_SPANS_SCHEMA)).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    reach: int = 200,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping spans in `text` with `mask`, preserving all rows and columns.

    If `length_column` is given, it is updated for redacted texts. All other rows, including those with null text,
    are unchanged. Only texts that may contain a secret are shuffled.
    """
    candidates_df = _filter_candidate_documents(docs)
    keyed_df = candidates_df.select(F.struct("*").alias("row"), *_document_keys())
    joined_df = keyed_df.join(
        _detect_spans(candidates_df, reach), _DOCUMENT_KEY_COLUMNS, "left"
    )
    masked_df = joined_df.withColumn(
        "masked", _mask_spans(sanitize_text("row.text"), F.col("spans"), mask)
    )
    updated_row = F.col("row").withField("text", F.col("masked"))
    if length_column:
        updated_row = updated_row.withField(
            length_column, F.length("masked").cast(docs.schema[length_column].dataType)
        )
    redacted_df = masked_df.select(
        F.nvl2("masked", updated_row, "row").alias("row")
    ).select("row.*")
    return docs.filter(~_may_contain_secret()).union(redacted_df)


def _document_keys() -> list[Column]:
    return [F.xxhash64("doc_id").alias("id_key"), F.xxhash64("text").alias("text_key")]


def _may_contain_secret() -> Column:
    """Build a prefilter for texts that match a strong pattern or a weak secret. No other text can produce spans."""
    patterns_by_prefilter = defaultdict(list)
    for rule in ALL_PATTERNS:
        if rule in STRONG_KINDS or rule.role == SECRET:
            patterns_by_prefilter[rule.clue].append(rule.pattern)
    text = F.coalesce("text", F.lit(""))
    return reduce(
        or_,
        (
            text.rlike(prefilter) & text.rlike("|".join(patterns))
            for prefilter, patterns in patterns_by_prefilter.items()
        ),
    )


def _filter_candidate_documents(docs: DataFrame) -> DataFrame:
    """Return the documents that may contain a secret.

    These texts hold the credentials, so they are checkpointed rather than saved to a table: Spark cleans up checkpoints.
    """
    return materialize(docs.filter(_may_contain_secret()))


def _detect_spans(docs: DataFrame, reach: int) -> DataFrame:
    """Return one row of `spans` per distinct document with at least one reportable match."""
    matches_df = _parts(docs)
    is_strong = F.col("kind") < len(STRONG_KINDS)
    reported_df = matches_df.filter(is_strong).unionByName(
        _filter_linked_candidates(matches_df.filter(~is_strong), matches_df, reach)
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", "kind", "end", "byte_start", "byte_end"))
    )
    kind_names = F.lit([rule.name for rule in ALL_PATTERNS])
    spans = F.transform(
        sorted_spans,
        lambda s: F.struct(
            kind_names[s.kind], s.start, s.end, s.byte_start, s.byte_end
        ),
    )
    return reported_df.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        spans.cast(_SPANS_SCHEMA).alias("spans")
    )


def _parts(docs: DataFrame) -> DataFrame:
    """Return all strong and weak matches with their `kind` index, `scope` index and `role`."""
    rules = (*ALL_PATTERNS, _SCOPE_END)
    matches = let(
        sanitize_text("text"),
        lambda text: F.concat(
            *(_find_matches(text, *entry) for entry in enumerate(rules))
        ),
    )
    matches_df = docs.select(*_document_keys(), F.inline(matches)).distinct()
    is_scope_end = F.col("kind") == len(ALL_PATTERNS)
    scope = F.count_if(is_scope_end).over(
        Window.partitionBy(_DOCUMENT_KEY_COLUMNS).orderBy("start")
    )
    role = F.lit([rule.role for rule in rules])[F.col("kind")]
    return saved(
        matches_df.withColumns({"scope": scope, "role": role}).filter(~is_scope_end)
    )


def _find_matches(text: Column, rule_index: int, rule: SecretPattern) -> Column:
    """Return the spans in `text` that match `rule`.

    Spark does not return match offsets, so they are computed as prefix sums of the gap and match lengths.
    """

    def compute_spans(extracted):
        def compute_end_offsets(length_fn):
            widths = F.zip_with(
                extracted.gaps,
                extracted.matches,
                lambda gap, match: length_fn(gap) + length_fn(match),
            )
            return prefix_sums(widths)

        def build_span(end, i):
            return F.struct(
                F.lit(rule_index).alias("kind"),
                (end.chars - F.length(extracted.matches[i])).alias("start"),
                end.chars.alias("end"),
                (end.bytes - F.octet_length(extracted.matches[i])).alias("byte_start"),
                end.bytes.alias("byte_end"),
            )

        end_offsets = F.arrays_zip(
            compute_end_offsets(F.length).alias("chars"),
            compute_end_offsets(F.octet_length).alias("bytes"),
        )
        spans = F.transform(
            F.slice(end_offsets, 1, F.size(extracted.matches)), build_span
        )
        return F.filter(
            spans, lambda _, i: F.length(extracted.values[i]) >= rule.min_length
        )

    pattern = F.lit(rule.pattern)
    regex_results = F.struct(
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("values"),
    )
    return F.when(
        text.rlike(rule.clue) & text.rlike(rule.pattern),
        let(regex_results, compute_spans),
    ).otherwise(F.array())


def _filter_linked_candidates(
    candidates_df: DataFrame, matches_df: DataFrame, reach: int
) -> DataFrame:
    """Return the candidates that have a complementary match within `reach` characters.

    The interval join is implemented as an equi-join on bins of `reach` characters. A match padded by `reach` covers
    at least one edge of every bin it overlaps, so two offsets per bin and role describe the combined coverage.
    Even for a text dense with matches, the join therefore yields at most one row per candidate and bin.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    join_keys = [*_DOCUMENT_KEY_COLUMNS, "scope", "role", "bin"]
    padded_start = F.col("start") - reach
    padded_end = F.col("end") + reach

    def explode_bins(low, high):
        return F.explode(F.sequence(F.floor(low / reach), F.floor(high / reach)))

    complementary_roles = F.create_map(
        *(F.lit(item) for entry in COMPLEMENTARY_ROLES.items() for item in entry)
    )
    covers_left_edge = padded_start <= F.col("bin") * reach
    coverage_df = (
        matches_df.withColumn("bin", explode_bins(padded_start, padded_end))
        .withColumn("role", F.explode(complementary_roles[F.col("role")]))
        .groupBy(join_keys)
        .agg(
            F.max(F.when(covers_left_edge, padded_end)).alias("up_to"),
            F.min(F.when(~covers_left_edge, padded_start)).alias("on_from"),
        )
    )
    joined_df = candidates_df.withColumn(
        "bin", explode_bins(F.col("start"), F.col("end"))
    ).join(coverage_df, join_keys)
    return (
        joined_df.filter("start <= up_to OR end >= on_from")
        .select(candidates_df.columns)
        .distinct()
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask `spans` by joining the gaps between them with `mask`.

    With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    """
    gap_bounds = F.struct(
        text.cast("binary").alias("bytes"),
        F.array_prepend(F.sort_array(spans.byte_end), 0).alias("begins"),
        F.array_append(spans.byte_start, F.octet_length(text)).alias("stops"),
    )

    def extract_gaps(bounds):
        def extract_gap(begin, i):
            is_gap = (
                (bounds.stops[i] > begin) | (i == 0) | (i == F.size(bounds.begins) - 1)
            )
            return F.when(
                is_gap,
                F.substring(bounds.bytes, begin + 1, bounds.stops[i] - begin).cast(
                    "string"
                ),
            )

        return F.transform(bounds.begins, extract_gap)

    return F.array_join(let(gap_bounds, extract_gaps), mask)
