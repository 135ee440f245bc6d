"""Detect and redact credentials.

Three fixed patterns are always reported: long values assigned to a credential key, access key ids and long hex
strings. Any other value in a credential context is reported if it is hard to guess. This catches short or
punctuated passwords while ignoring placeholders such as ``changeme123`` and words that are common in the corpus.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    length,
    log2,
    struct,
)

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.kernels.arrays import byte_sizes, iter_chunk_slices, split_words
from tallyhouse.llm.kernels.guess_cost import (
    LONGEST_WORD,
    SHORTEST_WORD,
    GuessCostEstimator,
)
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_texts
from tallyhouse.session import workspace

MIN_GUESS_BITS = 36.0
PLACEHOLDER = "[REDACTED]"
HARD_TO_GUESS_KIND = "guess"

# Maps each kind to a regex whose only capture group is the secret, and the secret's minimum length.
FIXED_SHAPES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Common passwords and words used in documentation placeholders, most likely first.
COMMON_PASSWORD_WORDS = """
    password your here secret token key api example change changeme test admin default redacted dummy sample
    placeholder none null true false user name root pass login access insert enter replace value string todo
    hidden required letmein welcome iloveyou monkey dragon master sunshine princess football baseball shadow
    superman trustno1 hunter hello freedom whatever summer winter spring autumn love
""".split()

_CREDENTIAL_NAMES = r"(?i:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private|auth)[-_ ]?key)"
_VALUE = r"""(?:"([^"\r\n]+)"|'([^'\r\n]+)'|([^\s"']*[^\s"'.,;]))"""
# Assignments, command-line options, authorization headers and URL userinfo.
_CONTEXTS = (
    rf"""{_CREDENTIAL_NAMES}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_VALUE}""",
    rf"--{_CREDENTIAL_NAMES} +{_VALUE}",
    rf"(?i:authorization: *(?:bearer|basic)) +{_VALUE}",
    r"://[^\s/:@]*:([^\s/@]+)@",
)
_CONTEXT_PATTERN = re.compile("|".join(_CONTEXTS), re.ASCII)
_SHAPE_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in FIXED_SHAPES.items()
}
_ANY_PATTERN = "|".join(
    [*_CONTEXTS, *(pattern for pattern, _ in FIXED_SHAPES.values())]
)

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_bits": pa.float64(),
        "shape_start": pa.int64(),
    }
)
_SPAN_SCHEMA = "struct<kind: string, start: long, end: long, guess_bits: double, shape_start: long>"


class Span(NamedTuple):
    """A secret's zero-based, end-exclusive range in code points. Credential values also include their guess cost.

    ``shape_start`` is the start of the full fixed-pattern match. For an assignment, that is the key before the secret.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    shape_start: int | None = None


class SecretScanner:
    """Detects secrets in text. ``words`` lists easily guessed words, most likely first; see :func:`get_frequent_words`."""

    def __init__(
        self, words: Sequence[str] = (), min_guess_bits: float = MIN_GUESS_BITS
    ):
        self._guesser = GuessCostEstimator([*COMMON_PASSWORD_WORDS, *words])
        self._min_guess_bits = min_guess_bits

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start, then kind. Values inside a fixed-pattern match are not reported twice."""
        fixed = sorted(self._fixed_shapes(text), key=lambda span: span.start)
        starts = [span.start for span in fixed]
        max_ends = [0, *accumulate((span.end for span in fixed), max)]
        candidates = []
        for match in _CONTEXT_PATTERN.finditer(text):
            start, end = match.span(match.lastindex)
            if max_ends[bisect_right(starts, start)] < end:
                candidates.append(
                    Span(
                        HARD_TO_GUESS_KIND,
                        start,
                        end,
                        self._guesser.bits(text[start:end]),
                    )
                )
        hard_to_guess = [
            span for span in candidates if span.guess_bits >= self._min_guess_bits
        ]
        return sorted(fixed + hard_to_guess, key=lambda span: span.start)

    def findings(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
        """Yield (row index, text, spans) for each text containing a secret, prefiltering with one combined regex."""
        is_candidate = pc.match_substring_regex(texts, _ANY_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate).tolist():
            text = texts[row].as_py()
            if spans := self.spans(text):
                yield row, text, spans

    def _fixed_shapes(self, text: str) -> Iterator[Span]:
        for kind, (pattern, min_length) in _SHAPE_PATTERNS.items():
            for match in pattern.finditer(text):
                if len(match[1]) >= min_length:
                    guess_bits = (
                        self._guesser.bits(match[1]) if kind == "assign" else None
                    )
                    yield Span(kind, *match.span(1), guess_bits, match.start())


def get_frequent_words(
    docs: DataFrame, max_words: int = 30_000, min_count: int = 5
) -> list[str]:
    """Return the ``max_words`` most frequent words, to model a dictionary attack. Ties are broken alphabetically.

    Only alphabetic words seen at least ``min_count`` times qualify, so a secret does not lower its own guess cost.
    """

    def count_words(batches: Batches) -> Batches:
        for batch in batches:
            texts = batch.column(0)
            chunks = (
                split_words(texts[chunk])[1]
                for chunk in iter_chunk_slices(byte_sizes(texts), 2 * CHUNK_BYTES)
            )
            counts = pa.Table.from_struct_array(
                pa.concat_arrays([pc.value_counts(words) for words in chunks])
            )
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            totals = totals.select(["values", "counts_sum"]).rename_columns(
                ["word", "times"]
            )
            yield from totals.filter(pc.utf8_is_alpha(totals["word"])).to_batches()

    counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_words,
        "word string, times long",
    )
    totals = counts.filter(length("word").between(SHORTEST_WORD, LONGEST_WORD)).groupBy(
        "word"
    )
    with workspace(docs.sparkSession, "words") as materializer:
        vocabulary = materializer(
            totals.agg(F.sum("times").alias("times")).filter(col("times") >= min_count)
        )
        # Derive a frequency cutoff from a histogram so that tasks do not each send a full top-k list.
        binned = vocabulary.groupBy(floor(8 * log2("times")))
        bins = sorted(
            binned.agg(
                F.min("times").alias("least"), count("*").alias("words")
            ).collect(),
            reverse=True,
        )
        cutoffs = (
            row.least
            for row, total in zip(bins, accumulate(row.words for row in bins))
            if total >= max_words
        )
        ranked = vocabulary.filter(col("times") >= next(cutoffs, 0)).orderBy(
            desc("times"), "word"
        )
        return [row.word for row in ranked.take(max_words)]


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id`` and ``secrets``, a list of :class:`Span` over the full text, for every row including duplicates.

    Null or empty text yields an empty list. Spans of different kinds may overlap. No shuffle is required.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            row: [span._asdict() for span in spans]
            for row, _, spans in scanner.findings(texts)
        }
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    spans = map_texts(sanitize_text(), scan, f"array<{_SPAN_SCHEMA}>")
    return docs.select("doc_id", spans.alias("secrets"))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    *,
    placeholder: str = PLACEHOLDER,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with one placeholder, preserving all rows and columns.

    ``length_column`` is set to the new character count. Rows without secrets, including null texts, are unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        redacted = {
            row: placeholder.join(_iter_text_outside_spans(spans, text))
            for row, text, spans in scanner.findings(texts)
        }
        return pa.array([redacted.get(row) for row in range(len(texts))], pa.string())

    df = docs.select(
        struct("*").alias("row"),
        map_texts(sanitize_text(), redact, "string").alias("redacted"),
    )
    row = col("row")
    for name, value in {
        "text": col("redacted"),
        length_column: length("redacted"),
    }.items():
        if name in docs.columns:
            row = row.withField(name, coalesce(value, col("row")[name]))
    return df.select(row.alias("row")).select("row.*")


def _iter_text_outside_spans(spans: Sequence[Span], text: str) -> Iterator[str]:
    """Yield the text before, between and after the groups of overlapping spans."""
    yield text[: spans[0].start]
    max_end = spans[0].end
    for span in spans:
        if span.start > max_end:
            yield text[max_end : span.start]
        max_end = max(max_end, span.end)
    yield text[max_end:]
