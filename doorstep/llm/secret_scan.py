"""Detect credentials in text and classify them as leaks or examples by their owner count.

A key from a tutorial is pasted by many unrelated owners, while a leaked key is confined to its
owner, however often that owner copies it. Each candidate's value is therefore hashed, and distinct
repositories and owners are counted per hash across the corpus. Only built-in Spark functions are
used. Intermediate tables and results contain positions and hashes, never the values.

A document's repository is its `source`, and the owner is the prefix before the first slash.
Documents without a source count as one repository. Positions are zero-based code point offsets
with exclusive ends.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.rows import any_of, stack_rows
from doorstep.llm.corpus import apply_join_hint, select_texts, unique_column_name
from doorstep.llm.steps import save_result
from doorstep.operators.combine import join_skewed
from doorstep.operators.ordered import preceding_window, cumulative_window


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret.

    A match is a candidate if capture group `value_group`, which must end the match, has at least
    `min_length` characters.
    """

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# These patterns are reported regardless of verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
# A long token with no known format is reported only if it looks random and has few owners.
OPAQUE_PATTERN = SecretPattern("opaque", "(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}")
SECRET_PATTERNS = (*BASE_PATTERNS, OPAQUE_PATTERN)

# A value with at least this many owners is treated as a published example.
EXAMPLE_OWNER_THRESHOLD = 5
# Common placeholders for real credentials.
PLACEHOLDER_WORDS = (
    "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxx"
)
MIN_DISTINCT_CHARACTERS = 6
MASK = "[SECRET]"


def find_secrets(
    docs: DataFrame, owner_threshold: int = EXAMPLE_OWNER_THRESHOLD
) -> DataFrame:
    """Scan `docs` (doc_id, text, source) for secrets and return one row per finding.

    The columns are `doc_id`, `text_hash` (which distinguishes rows with the same id), `kind`, the
    match's `start` and `end`, `value_start`, `value_sha256`, the value's `n_repositories` and
    `n_owners`, and a `verdict`:

    * `example`: the value has at least `owner_threshold` owners.
    * `live`: it has fewer owners and looks like a real credential.
    * `weak`: it has fewer owners and looks like a placeholder or is too repetitive.

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. Findings from
    duplicate rows are deduplicated.
    """
    candidates = save_result(_find_candidates(docs))
    repos_per_owner = (
        candidates.select("value_sha256", "repository")
        .distinct()
        .groupBy("value_sha256", F.substring_index("repository", "/", 1))
        .count()
    )
    ownership_counts = repos_per_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    verdict = (
        F.when(F.col("n_owners") >= owner_threshold, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    return (
        join_skewed(candidates, ownership_counts, "value_sha256")
        .withColumn("verdict", verdict)
        .where((F.col("kind") != OPAQUE_PATTERN.name) | (F.col("verdict") == "live"))
        .select(
            *(
                "doc_id",
                "text_hash",
                "kind",
                "start",
                "end",
                "value_start",
                "value_sha256",
            ),
            *("n_repositories", "n_owners", "verdict"),
        )
        .distinct()
    )


def redact_secrets(
    docs: DataFrame, owner_threshold: int = EXAMPLE_OWNER_THRESHOLD, mask: str = MASK
) -> DataFrame:
    """Replace secret values other than examples with `mask`, dropping rows with a null id.

    Overlapping values are merged into one mask. `n_chars`, if present, is recomputed for redacted
    texts. All other rows and columns are unchanged, including null texts.
    """
    key_columns = ["doc_id", "text_hash"]
    window = Window.partitionBy(*key_columns).orderBy("value_start", "end")
    prev_mask_end = F.max("end").over(preceding_window(window))
    unmasked_span = F.struct(
        F.zeroifnull(prev_mask_end).alias("start"), F.col("value_start").alias("end")
    )
    is_mask_start = F.coalesce(F.col("value_start") > prev_mask_end, F.lit(True))
    edit_column = unique_column_name(docs, "edit")
    secrets = save_result(
        find_secrets(docs, owner_threshold).where(F.col("verdict") != "example")
    )
    edits = (
        secrets.withColumn("clear", F.when(is_mask_start, unmasked_span))
        .groupBy(*key_columns)
        .agg(
            F.sort_array(F.collect_list("clear")).alias("clear"),
            F.max("end").alias("last_end"),
        )
        .select(F.struct("*").alias(edit_column))
    )

    edit = F.col(edit_column)
    text = F.col("text").cast("string")
    tail = F.struct(
        edit["last_end"].alias("start"), F.length(text).cast("long").alias("end")
    )
    redacted = F.array_join(
        _extract_substrings(text, F.array_append(edit["clear"], tail)), mask
    )
    join_condition = (F.col("doc_id") == edit["doc_id"]) & (
        F.xxhash64(text) == edit["text_hash"]
    )
    result = (
        docs.where(F.col("doc_id").isNotNull())
        .join(apply_join_hint(edits, secrets.count()), join_condition, "left")
        .withColumn("text", F.when(edit.isNull(), text).otherwise(redacted))
    )
    if "n_chars" in docs.columns:
        length = F.when(edit.isNotNull(), F.length("text")).cast(
            docs.schema["n_chars"].dataType
        )
        result = result.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return result.drop(edit_column)


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Find candidate matches, deriving offsets from a running sum of gap and match lengths."""
    text = F.col("text")
    columns_per_rule = [
        {
            "kind": F.lit(rule.name),
            "gaps": F.transform(F.split(text, rule.pattern), F.length),
            "matches": F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        }
        for rule in SECRET_PATTERNS
    ]
    key_columns = ["doc_id", "text_hash", "repository", "kind"]
    value, has_min_length = F.lit(None), F.lit(None)
    for rule in SECRET_PATTERNS:
        is_kind = F.col("kind") == rule.name
        extracted_value = F.regexp_extract("match", rule.pattern, rule.value_group)
        value = F.when(is_kind, extracted_value).otherwise(value)
        has_min_length = F.when(
            is_kind, F.length("value") >= rule.min_length
        ).otherwise(has_min_length)

    matches = (
        select_texts(docs, "doc_id", "text", "source")
        .where(any_of(text.rlike(rule.pattern) for rule in SECRET_PATTERNS))
        .select(
            "doc_id",
            F.xxhash64(text).alias("text_hash"),
            F.coalesce("source", F.lit("")).alias("repository"),
            stack_rows(columns_per_rule),
        )
        .select(
            *key_columns,
            F.posexplode(F.arrays_zip("gaps", "matches")).alias("number", "piece"),
        )
        .where(F.col("piece.matches").isNotNull())
        .withColumn("match", F.col("piece.matches"))
        .withColumn("value", value)
        .select(
            *key_columns,
            "number",
            F.col("piece.gaps").alias("gap"),
            F.length("match").alias("length"),
            F.length("value").alias("value_length"),
            F.when(has_min_length, F.sha2("value", 256)).alias("value_sha256"),
            _is_likely_secret(F.col("kind"), F.col("value")).alias("looks_live"),
        )
        .distinct()
    )
    window = cumulative_window(Window.partitionBy(*key_columns).orderBy("number"))
    end = F.col("end")
    return (
        matches.withColumn("end", F.sum(F.col("gap") + F.col("length")).over(window))
        .where(F.col("value_sha256").isNotNull())
        .withColumns(
            {"start": end - F.col("length"), "value_start": end - F.col("value_length")}
        )
        .select(
            *key_columns, "start", "end", "value_start", "value_sha256", "looks_live"
        )
    )


def _is_likely_secret(kind: Column, value: Column) -> Column:
    has_varied_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    has_interleaved_digits = F.regexp_count(value, F.lit("[0-9][A-Za-z]")) >= 2
    looks_random = has_interleaved_digits & value.rlike("[a-z]") & value.rlike("[A-Z]")
    return (
        has_varied_chars
        & ~value.rlike(PLACEHOLDER_WORDS)
        & ((kind != OPAQUE_PATTERN.name) | looks_random)
    )


def _extract_substrings(text: Column, spans: Column) -> Column:
    """Extract each span's text via UTF-32, since UTF-8 needs a scan from the start per span."""
    bom = F.lit("\ufeff".encode("utf-32-be"))

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["start"] * 4 + 1
            length = (span["end"] - span["start"]) * 4
            span_bytes = encoded.substr(start.cast("int"), length.cast("int"))
            return F.decode(F.concat(bom, span_bytes), "UTF-32")

        return F.transform(spans, extract_span)

    # Wrap the encoded text in an array so it is evaluated once rather than per span.
    return F.transform(F.array(F.encode(text, "UTF-32")), extract_spans)[0]
