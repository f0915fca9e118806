"""Secret scanning that correlates the parts of a credential.

Some strings can be identified as secrets without context. Others, such as a user name, a host or a bare
random string, are only significant in combination. These weak candidates are reported only when an
interval join finds a complementary part nearby, in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import join_as_struct, unused_column_name, whole_text
from claimlake.llm.workers import vectorize_row_function, with_arrow_columns
from claimlake.operators import aggregate
from claimlake.sources.scratch import materialize


class Detector(NamedTuple):
    """Detects one kind of credential part: the pattern's last capture group, or the full match if it has none."""

    kind: str
    role: str
    certain: bool
    pattern: str
    min_length: int = 1
    must_contain: tuple[str, ...] = ()


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = r"""([^\s"'`,;<>\[\]{}]+)"""
_REQUIRED_CHAR_CLASSES = ("[a-z]", "[A-Z]", "[0-9]")

# Key names used for each credential part in config files, connection strings and request headers.
_SECRET_NAME = r"(?i:pass(?:word|wd|phrase)|pwd|secret|token|(?:api|access|account|private|secret)[_-]?key)"
_ACCOUNT_NAME = r"(?i:(?:user|account)(?:[_-]?name)?|login|\buid|user\x20id|(?:client|app|key|user)[_-]?id)"
_HOST_NAME = r"(?i:host(?:name)?|server|endpoint|data\x20source)"

# Private key body: header or base64 lines. Line breaks may be escaped or replaced by spaces.
_KEY_LINE = r"(?:[\x20\t]*(?:[\r\n]|\\[rn]))+[\x20\t]*(?:[A-Za-z-]+:\x20[^\r\n\\]*|[A-Za-z0-9+/=]+)"
_KEY_RUN = r"\x20(?:[A-Za-z0-9+/=]{16,}|[A-Za-z0-9+/]+=+)"

DETECTORS = (
    Detector(
        "assign",
        "secret",
        True,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    Detector("access", "identifier", True, r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", "secret", True, r"[0-9a-f]{32,}"),
    Detector("password", "secret", False, rf"{_SECRET_NAME}{_ASSIGNMENT}{_VALUE}", 4),
    Detector(
        "password",
        "secret",
        False,
        r"\bmachine\s+\S+\s+login\s+\S+\s+password\s+([^\s\[\]]+)",
    ),
    Detector(
        "authorization",
        "secret",
        False,
        rf"(?i:authorization{_ASSIGNMENT}(?:basic|bearer|token))\x20+{_VALUE}",
    ),
    Detector(
        "private_key",
        "secret",
        False,
        rf"PRIVATE KEY(?: BLOCK)?-----((?:{_KEY_LINE}|{_KEY_RUN})+)",
        32,
    ),
    Detector("url_password", "secret", False, r"://[^\s/:@]*:([^\s/@\[\]]+)@"),
    Detector(
        "random",
        "secret",
        False,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        must_contain=_REQUIRED_CHAR_CLASSES,
    ),
    Detector("account", "identifier", False, rf"{_ACCOUNT_NAME}{_ASSIGNMENT}{_VALUE}"),
    Detector("account", "identifier", False, rf"\bmachine\s+\S+\s+login\s+{_VALUE}"),
    Detector(
        "key_type",
        "identifier",
        False,
        r"-----BEGIN ((?:[A-Z0-9]+ )?PRIVATE KEY(?: BLOCK)?)-----",
    ),
    Detector(
        "url",
        "endpoint",
        False,
        r"://(?:[^\s/@]*@)?([A-Za-z0-9][A-Za-z0-9.-]*(?::[0-9]+)?)",
    ),
    Detector("host", "endpoint", False, rf"{_HOST_NAME}{_ASSIGNMENT}{_VALUE}"),
    Detector("host", "endpoint", False, rf"\bmachine\s+{_VALUE}\s+login\s"),
)
CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)

_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]
_PREFILTER_PATTERN = "|".join(
    d.pattern for d in DETECTORS if d.certain or d.role == "secret"
)
_SCOPE_BOUNDARY = re.compile(r"\n[ \t\r]*(?=\n|\[[^\[\]\n]+\][ \t\r]*\n)")
_CANDIDATES_SCHEMA = "array<struct<start int, rank int, end int, scope int, kind string, role string, certain boolean, match_start int>>"


def _find_candidates(text: str) -> Iterator[tuple]:
    boundaries = [boundary.end() for boundary in _SCOPE_BOUNDARY.finditer(text)]
    for rank, (detector, pattern) in enumerate(zip(DETECTORS, _PATTERNS)):
        for match in pattern.finditer(text):
            value, (start, end) = match[pattern.groups], match.span(pattern.groups)
            if len(value) >= detector.min_length and all(
                re.search(x, value) for x in detector.must_contain
            ):
                scope = bisect_right(boundaries, start)
                yield start, rank, end, scope, detector.kind, detector.role, detector.certain, match.start()


def _prefilter_texts(texts: pa.Array) -> list[pa.Array]:
    """Flag texts that may have a finding, in one fast pass. The rest match no secret or `certain` detector."""
    return [pc.match_substring_regex(texts, _PREFILTER_PATTERN)]


def _scan(texts: pa.Array) -> list[list]:
    flags = _prefilter_texts(texts)[0].to_pylist()
    return [
        [
            list(_find_candidates(texts[i].as_py())) if is_flagged else []
            for i, is_flagged in enumerate(flags)
        ]
    ]


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(text_col, 256))


def _filter_corroborated(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Keep weak candidates that have a complementary part within `max_distance` code points in the same scope.

    Both sides of the join are binned with width `max_distance`, so only nearby candidates are compared.
    """
    weak_df = candidates_df.filter("NOT certain").selectExpr(
        "*",
        f"explode(sequence((start - {max_distance}) DIV {max_distance}, (end + {max_distance}) DIV {max_distance})) AS bin",
    )
    other_df = candidates_df.selectExpr(
        "*",
        f"explode(sequence(start DIV {max_distance}, end DIV {max_distance})) AS bin",
    )
    join_condition = f"""
        weak.digest = other.digest AND weak.scope = other.scope AND weak.bin = other.bin
        AND (weak.role = 'secret') != (other.role = 'secret')
        AND greatest(other.start - weak.end, weak.start - other.end) BETWEEN 0 AND {max_distance}
    """
    return (
        weak_df.alias("weak")
        .join(other_df.alias("other"), F.expr(join_condition), "semi")
        .drop("bin")
    )


def _compute_findings(docs: DataFrame, text_col: str, max_distance: int) -> DataFrame:
    """Return the `secrets` of each distinct text with findings, keyed by the text's `digest`."""
    if max_distance < 1:
        raise ValueError("the reach is at least one code point")
    texts = docs.select(F.col(text_col).alias("text"))
    scanned_df = with_arrow_columns(
        texts, _scan, f"parts {_CANDIDATES_SCHEMA}", whole_text("text")
    )
    matched_df = scanned_df.filter("size(parts) > 0").select(
        _digest("text").alias("digest"), "parts"
    )
    candidates_df = materialize(
        matched_df.selectExpr("digest", "inline(parts)").distinct()
    )
    findings_df = candidates_df.filter("certain").unionByName(
        _filter_corroborated(candidates_df, max_distance)
    )
    grouped_df = aggregate(
        findings_df,
        ["digest"],
        found="array_sort(collect_set(struct(start, rank, end, kind, role, certain, match_start)))",
    )
    # Drop a weak finding as a duplicate if it has the same span as the previous finding.
    dedup_filter = "(x, i) -> x.certain OR NOT (x.start, x.end) <=> (get(found, i - 1).start, get(found, i - 1).end)"
    projection = "x -> struct(x.kind, x.role, x.start, x.end, x.certain, x.match_start)"
    secrets_expr = f"transform(filter(found, {dedup_filter}), {projection}) AS secrets"
    return materialize(grouped_df.selectExpr("digest", secrets_expr))


def find_secrets(
    docs: DataFrame, text_col: str = "text", max_distance: int = 256
) -> DataFrame:
    """Add `secrets`: the `kind`, `role`, `start`, `end`, `certain` and `match_start` of each finding.

    `start` is the offset of the value, and `match_start` includes any prefix, such as `token = `.
    Findings are sorted by start, then by `DETECTORS` order. Spans are in code points and end-exclusive.
    Matches from `certain` detectors are always reported. A weak secret needs an identifier or endpoint, and a
    weak identifier or endpoint needs a secret, within `max_distance` and with no blank or `[section]` line
    between them. Null or clean texts get an empty array, and identical texts get identical findings.
    """
    digest_col = unused_column_name(docs)
    keyed_df = docs.withColumn(digest_col, _digest(text_col))
    findings_col = unused_column_name(keyed_df)
    joined_df = join_as_struct(
        keyed_df,
        _compute_findings(docs, text_col, max_distance),
        {"digest": F.col(digest_col)},
        findings_col,
    )
    return joined_df.withColumn(
        "secrets", F.coalesce(F.col(findings_col)["secrets"], F.array())
    ).drop(digest_col, findings_col)


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    max_distance: int = 256,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping findings with one `mask`. Null and clean texts pass through unchanged.

    Only the few texts flagged by the prefilter are shuffled.
    """

    def redact(text: str, secrets: list[dict]) -> tuple[str]:
        segments, offset = [], 0
        for secret in secrets:
            if secret["start"] >= offset:
                segments.append(text[offset : secret["start"]])
            offset = max(offset, secret["end"])
        return (mask.join([*segments, text[offset:]]),)

    text_field = f"row.`{text_col}`"
    struct_df = docs.select(F.struct("*").alias("row"))
    flagged_df = with_arrow_columns(
        struct_df, _prefilter_texts, "suspect boolean", whole_text(text_field)
    )
    findings_df = find_secrets(
        materialize(flagged_df.filter("suspect")), text_field, max_distance
    )
    masked_df = with_arrow_columns(
        findings_df,
        vectorize_row_function(redact),
        "masked string",
        whole_text(text_field),
        F.col("secrets"),
    )
    redacted_df = masked_df.select(
        F.col("row").withField(f"`{text_col}`", F.col("masked")).alias("row")
    )
    return (
        flagged_df.filter("NOT suspect")
        .select("row.*")
        .union(redacted_df.select("row.*"))
    )
