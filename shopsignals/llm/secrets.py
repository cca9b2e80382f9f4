"""Secret detection and redaction: high-recall regexes extract candidates, and a random forest filters false positives.

The features are a candidate's length, character transitions, dictionary word coverage, file path and
surrounding words. Scanning and redaction do not require a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit

from shopsignals.llm.arrays import text_udf, sanitize_utf8
from shopsignals.llm.forest import RandomForest
from shopsignals.llm.training import bounded_sample


class DetectionRule(NamedTuple):
    """A regex rule: ``pattern`` captures the candidate in group 1, and ``hint`` is a much cheaper prefilter."""

    kind: str
    hint: str
    pattern: str


REDACTION_MASK = "[SECRET]"

_KEY_NAME_PATTERN = "passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|auth|signing)[_-]?key"
_ASSIGNMENT_PATTERN = (
    rf"""(?i:{_KEY_NAME_PATTERN})[\w-]{{0,20}}["']?[ \t]*(?:=>|:=|[:=])"""
)
# API key prefixes of well-known services.
_SERVICE_PREFIX_PATTERN = (
    r"gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_|pypi-"
)

# Ordered from most to least specific; when candidates overlap, the earlier rule takes precedence.
RULES = (
    DetectionRule(
        "private_key",
        "PRIVATE KEY",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----\s*"
        r"((?:[\w-]+: .*\s+)*(?:[\w+/=\\]{16,}\s+)*(?:[\w+/=\\]{16,}|[\w+/=\\]+(?=\s*-----END)))",
    ),
    DetectionRule("cloud_key", "A[KS]IA[A-Z0-9]{16}", r"\b(A[KS]IA[A-Z0-9]{16})\b"),
    DetectionRule(
        "service_token",
        rf"(?:{_SERVICE_PREFIX_PATTERN})[\w-]{{20}}",
        rf"(?<![\w-])((?:{_SERVICE_PREFIX_PATTERN})[\w-]{{20,}})",
    ),
    DetectionRule(
        "web_token", r"eyJ[\w-]{8}", r"(?<![\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"
    ),
    DetectionRule(
        "url_password", r"://[^\s/]*@", r"://[^\s:/@]{0,64}:([^\s/@]{6,256})@"
    ),
    DetectionRule(
        "authorization",
        "(?i:bearer|basic) ",
        r"\b(?i:bearer|authorization: basic) ([\w.+/~-]{16,}=*)",
    ),
    DetectionRule(
        "assignment",
        _ASSIGNMENT_PATTERN,
        _ASSIGNMENT_PATTERN + r"""[ \t]*["']?([^\s"']{5,}[^\s"'.,;])""",
    ),
    DetectionRule(
        "random_string",
        r"\d[\w+/-]{9}|[\w+/-]{9}\d",
        r"(?<![\w+/-])(?=[\w+/-]*\d)([\w+/-]{20,}={0,2})",
    ),
)

# Words that are common in placeholders and source code but rare in real credentials.
DICTIONARY = """
    access account admin application auth bearer change client config credential current data default demo
    description dummy empty enter environ example expire fake false field file first form function generate
    get hash header here hidden index input insert invalid key length load local login manager member name
    new none null number object optional param pass placeholder private process public read redacted refresh
    replace request required reset response sample secret secure self server service session setting should
    some store string system test text this todo token true type undefined unknown user value variable
    version with word your
""".split()

# Keywords in a candidate's context or file path that make it more or less likely to be a credential.
_SUSPICIOUS_CONTEXT_PATTERN = re.compile(
    f"{_KEY_NAME_PATTERN}|bearer|authorization|login"
)
_BENIGN_CONTEXT_PATTERN = re.compile(
    r"commit|sha\d*\b|md5|checksum|digest|hash|etag|uuid|(?<![a-z])id\b|revision|example|sample"
)
_TEST_PATH_PATTERN = re.compile(
    r"test|spec|fixture|example|sample|mock|docs?/|\.md$|\.lock$"
)
_CONFIG_PATH_PATTERN = re.compile(
    r"\.env|config|setting|secret|credential|deploy|\.ya?ml$|\.ini$|\.properties$"
)

_CANDIDATES_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, before: string, after: string>>"
_SCAN_RESULT_SCHEMA = "struct<findings: array<struct<kind: string, start: long, end: long, score: double>>, masked: string>"
_CONTEXT_CHARS = 48
_BLANKS_PATTERN = re.compile(r"[ \t]+")


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str


@dataclass(frozen=True)
class SecretModel:
    forest: RandomForest
    dictionary: re.Pattern

    def scan(self, texts: pa.Array, paths: pa.Array, threshold: float) -> pa.Array:
        """Return each text's findings and its masked text, which is null if no finding reaches the threshold."""
        findings = [[]] * len(texts)
        masked = [None] * len(texts)
        for row, text in _prefilter_texts(texts):
            if candidates := _extract_candidates(text):
                features = [
                    _extract_features(candidate, paths[row].as_py(), self.dictionary)
                    for candidate in candidates
                ]
                scored = list(
                    zip(candidates, self.forest.probabilities(np.array(features)))
                )
                findings[row] = [
                    (candidate.kind, candidate.start, candidate.end, score)
                    for candidate, score in scored
                ]
                masked[row] = _mask_secrets(
                    text,
                    [candidate for candidate, score in scored if score >= threshold],
                )
        finding_type = pa.struct(
            {
                "kind": pa.string(),
                "start": pa.int64(),
                "end": pa.int64(),
                "score": pa.float64(),
            }
        )
        fields = pa.array(findings, pa.list_(finding_type)), pa.array(
            masked, pa.string()
        )
        return pa.StructArray.from_arrays(fields, ["findings", "masked"])


def find_candidates(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return one row per candidate for labelling, with a ``candidate`` struct and the document's non-text columns."""

    def extract_batch(texts: pa.Array) -> pa.Array:
        candidates_by_row = {
            row: _extract_candidates(text) for row, text in _prefilter_texts(texts)
        }
        field_types = (
            pa.string(),
            pa.int64(),
            pa.int64(),
            pa.string(),
            pa.string(),
            pa.string(),
        )
        candidate_type = pa.struct(list(zip(Candidate._fields, field_types)))
        return pa.array(
            [candidates_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(candidate_type),
        )

    return docs.withColumn(
        "candidate",
        explode(text_udf(extract_batch, _CANDIDATES_SCHEMA)(col(text_column))),
    ).drop(text_column)


def train_secret_model(
    findings: DataFrame,
    label_column: str = "is_secret",
    path_column: str | None = "path",
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 40,
    max_depth: int = 14,
    max_examples: int = 50_000,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on at most ``max_examples`` rows of ``find_candidates`` output with a boolean label.

    Rows with a null label or candidate are ignored. If no rows remain, every candidate is classified as a secret.
    """
    dictionary_pattern = re.compile(
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    )
    labelled_df = findings.select(
        "candidate",
        _path_or_empty(path_column),
        col(label_column).cast("boolean").alias("label"),
    )
    examples = bounded_sample(
        labelled_df.dropna(), max_examples, *labelled_df.columns
    ).collect()
    features = [
        _extract_features(
            Candidate(*example.candidate), example.path, dictionary_pattern
        )
        for example in examples
    ]
    labels = [example.label for example in examples]
    return SecretModel(
        RandomForest.fit(
            np.array(features or [[0.0]]),
            np.array(labels or [True]),
            num_trees,
            max_depth,
            seed,
        ),
        dictionary_pattern,
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Add ``findings`` and ``redacted`` columns, replacing any existing columns with those names.

    ``findings`` lists every candidate in the full text, ordered by position and without overlaps. Each has a
    ``kind``, character offsets ``start`` and ``end`` (exclusive), and a ``score``, the probability that it is a
    real credential. ``redacted`` is the text with findings that score at least ``threshold`` replaced by
    ``REDACTION_MASK``. A null or empty text has no findings and is left unchanged, and a null path is treated as
    empty. Rows are scored independently, so duplicate rows get the same result.
    """
    scan_result = _scan_column(model, threshold, text_column, path_column)
    return docs.withColumns(
        {
            "findings": scan_result.findings,
            "redacted": coalesce(scan_result.masked, text_column),
        }
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Redact the text column as in ``scan_secrets``, keeping all rows and leaving other columns unchanged."""
    masked = _scan_column(model, threshold, text_column, path_column).masked
    return docs.withColumn(text_column, coalesce(masked, text_column))


def _path_or_empty(path_column: str | None) -> Column:
    return (
        coalesce(col(path_column).cast("string"), lit("")) if path_column else lit("")
    ).alias("path")


def _scan_column(
    model: SecretModel, threshold: float, text_column: str, path_column: str | None
) -> Column:
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return model.scan(texts, paths, threshold)

    return arrow_udf(scan, _SCAN_RESULT_SCHEMA)(
        sanitize_utf8(col(text_column)), _path_or_empty(path_column)
    )


def _mask_secrets(text: str, secrets: list[Candidate]) -> str | None:
    starts = [0, *(secret.end for secret in secrets)]
    ends = [*(secret.start for secret in secrets), len(text)]
    return (
        REDACTION_MASK.join(text[start:end] for start, end in zip(starts, ends))
        if secrets
        else None
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    matches = pc.match_substring_regex(texts, "|".join(rule.hint for rule in RULES))
    return (
        (row, texts[row].as_py()) for row in pc.indices_nonzero(matches).to_pylist()
    )


def _extract_candidates(text: str) -> list[Candidate]:
    covered_mask = bytearray(len(text))
    candidates = []
    for rule in RULES:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(1)
            if not any(covered_mask[start:end]):
                covered_mask[start:end] = b"\1" * (end - start)
                context = (
                    _get_preceding_context(match),
                    text[end : end + _CONTEXT_CHARS],
                )
                candidates.append(
                    Candidate(rule.kind, start, end, text[start:end], *context)
                )
    return sorted(candidates, key=lambda candidate: candidate.start)


def _get_preceding_context(match: re.Match) -> str:
    """Return the text before a candidate, collapsing alignment whitespace so the key name stays in the window."""
    text, start = match.string, match.start()
    return (
        text[max(start - _CONTEXT_CHARS, 0) : start]
        + _BLANKS_PATTERN.sub(" ", text[start : match.start(1)])
    )[-_CONTEXT_CHARS:]


def _extract_features(
    candidate: Candidate, path: str, dictionary_pattern: re.Pattern
) -> list[float]:
    value = candidate.value
    length = len(candidate.value)
    char_classes = [
        0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3
        for c in value
    ]
    delta_counts = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    before = candidate.before.lower()
    after = candidate.after.lower()
    preceding_words = " ".join(re.findall(r"\w+", before)[-2:])
    return [
        length,
        [rule.kind for rule in RULES].index(candidate.kind),
        # Character distribution and transitions
        *(char_classes.count(char_class) / length for char_class in range(4)),
        sum(first != second for first, second in pairwise(char_classes)) / length,
        delta_counts[0] / length,
        delta_counts[1] / length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        max(map(len, re.findall("[0-9a-fA-F]*", value))) / length,
        bool(re.search(r"^[$<{%\[]|[(\[]", value)),
        # Dictionary coverage
        sum(map(len, dictionary_pattern.findall(value.lower()))) / length,
        # File path and context keywords
        *(
            bool(pattern.search(path.lower()))
            for pattern in (_TEST_PATH_PATTERN, _CONFIG_PATH_PATTERN)
        ),
        *(
            bool(pattern.search(context))
            for pattern in (_SUSPICIOUS_CONTEXT_PATTERN, _BENIGN_CONTEXT_PATTERN)
            for context in (preceding_words, before, after)
        ),
    ]
