"""Detect secrets in text, including multi-part credentials.

Strong patterns are reported regardless of context. Weak patterns, such as a short password, a random-looking string,
a username or a server address, are too common to report alone. A weak match is reported only when an interval join
finds a complementary match nearby: an identifier or endpoint for a secret, or a secret for either of those.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from appvitals.llm.columns import ROW_KEY_TYPE, row_key, text_or_empty
from appvitals.llm.tasks import map_slices
from appvitals.workspace import materialized

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Rule for one kind of credential part: the leftmost, non-overlapping ``pattern`` matches that pass ``accepts``."""

    kind: str
    role: str
    pattern: str
    strong: bool = False
    accepts: Callable[[re.Match], bool] = bool


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i)({key_pattern})["']? *[:=] *["']?({value_pattern})"""


def _has_mixed_case_and_digit(match: re.Match) -> bool:
    return all(
        re.search(char_class, match[0]) for char_class in ("[a-z]", "[A-Z]", "[0-9]")
    )


_SECRET_ASSIGNMENT_PATTERN = _assignment_pattern(
    "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
)
_ACCOUNT_KEY_PATTERN = (
    r"\b(?:\w{1,20}_)?(?:user(?:_?name)?|uid|login|account|client_?id|key_?id)"
)
_SERVER_KEY_PATTERN = r"\b(?:\w{1,20}_)?(?:host(?:name)?|server|endpoint)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _SECRET_ASSIGNMENT_PATTERN,
        strong=True,
        accepts=lambda match: len(match[2]) >= 12,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{14,}", strong=True),
    Detector("hex", SECRET, "[0-9a-f]{16,}", strong=True),
    Detector(
        "short_secret",
        SECRET,
        _SECRET_ASSIGNMENT_PATTERN,
        accepts=lambda match: 4 <= len(match[2]) < 12,
    ),
    Detector(
        "random", SECRET, "[A-Za-z0-9+/]{20,}={0,2}", accepts=_has_mixed_case_and_digit
    ),
    Detector(
        "account",
        IDENTIFIER,
        _assignment_pattern(_ACCOUNT_KEY_PATTERN, "[A-Za-z0-9_.@+-]{2,}"),
    ),
    Detector(
        "server",
        ENDPOINT,
        _assignment_pattern(_SERVER_KEY_PATTERN, "[A-Za-z0-9_.:/-]{3,}"),
    ),
    Detector(
        "address",
        ENDPOINT,
        r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9_.:@%-]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b",
    ),
)

# A scope ends at a blank line or just before a [section] header.
_SCOPE_END_RE = re.compile(r"\n(?=[ \t\r]*\n|\[[^\]\n]{1,80}\][ \t\r]*\n)")
_MATCH_SCHEMA = f"key {ROW_KEY_TYPE}, scope int, kind string, role string, strong boolean, start bigint, end bigint"


def find_credentials(
    docs_df: DataFrame,
    max_distance: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per finding: the id, ``kind``, ``role``, ``strong``, and ``start`` and ``end`` of the full match.

    Offsets are in code points, end exclusive. Strong matches are always reported. A weak match requires a
    non-overlapping complementary match in the same paragraph or section, at most ``max_distance`` code points away.
    Detectors run independently, so their spans can overlap. Null and empty texts have no findings, and findings from
    duplicate rows are deduplicated. Texts are scanned in full regardless of length, other columns are ignored, and
    empty input returns no rows. Rows with a null id are reported with a null id.
    """
    texts_df = docs_df.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    matches_df = materialized(
        map_slices(texts_df, _find_matches, _MATCH_SCHEMA).distinct()
    )

    # Explode both join sides into the offset buckets they overlap, so each match is compared only with nearby ones.
    def explode_buckets(margin: int) -> Column:
        first_bucket, last_bucket = (
            F.floor(offset / max(max_distance, 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return F.explode(F.sequence(first_bucket, last_bucket))

    weak_df = (
        matches_df.filter(~F.col("strong"))
        .withColumn("stretch", explode_buckets(max_distance))
        .alias("weak")
    )
    other_df = matches_df.withColumn("stretch", explode_buckets(0)).alias("other")
    gap = F.greatest(
        F.col("other.start") - F.col("weak.end"),
        F.col("weak.start") - F.col("other.end"),
    )
    key_conditions = [
        F.col(f"weak.{name}") == F.col(f"other.{name}")
        for name in ("key", "scope", "stretch")
    ]
    is_complementary = (F.col("weak.role") == SECRET) != (F.col("other.role") == SECRET)
    confirmed_df = weak_df.join(
        other_df,
        [*key_conditions, is_complementary, gap.between(0, max_distance)],
        "left_semi",
    )
    findings_df = matches_df.filter("strong").unionByName(
        confirmed_df.drop("stretch").distinct()
    )
    return findings_df.select(
        F.col("key.id").alias(id_col), "kind", "role", "strong", "start", "end"
    )


def _find_matches(batch: pa.RecordBatch) -> tuple:
    """Prefilter texts with Arrow's regex kernel, then extract match offsets only from the texts that match."""
    detectors_by_row = defaultdict(list)
    for detector in DETECTORS:
        for row_idx in pc.indices_nonzero(
            pc.match_substring_regex(batch["text"], detector.pattern)
        ).to_pylist():
            detectors_by_row[row_idx].append(detector)

    records = []
    for row_idx, detectors in detectors_by_row.items():
        text = batch["text"][row_idx].as_buffer().to_pybytes().decode(errors="replace")
        scope_ends = [match.start() for match in _SCOPE_END_RE.finditer(text)]
        records += [
            (
                row_idx,
                bisect_right(scope_ends, match.start()),
                detector.kind,
                detector.role,
                detector.strong,
                *match.span(),
            )
            for detector in detectors
            for match in filter(
                detector.accepts, re.finditer(detector.pattern, text, re.ASCII)
            )
        ]
    row_indices, *columns = (
        [record[field_idx] for record in records] for field_idx in range(7)
    )
    return batch["key"].take(pa.array(row_indices, pa.int64())), *columns
