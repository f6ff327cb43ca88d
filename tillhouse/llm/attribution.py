"""Token counts per section or field, computed by tokenizing the whole document once.

Tokenizing sections separately yields different tokens from those a model sees, because tokens can
cross section boundaries. Instead, each token's character span is matched to the sections that it
overlaps, and an attribution rule assigns each boundary-crossing token to exactly one of them. The
section counts therefore sum to the document total.
"""

import base64
import re
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import set_default_arrow_batch_size, rebatch_by_text_bytes
from tillhouse.llm.corpus import text_or_empty

# A boundary-crossing token is assigned to the section containing its first character, its last
# character, or most of its characters (ties go to the earliest section).
ATTRIBUTION_RULES = ("first", "last", "largest")
# Pre-tokenization regex that byte-level BPE uses to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The title is the first sentence of the first line; each remaining line or partial line is a
# paragraph. Both include trailing whitespace.
TITLE_AND_PARAGRAPHS_PATTERN = re.compile(
    r"(?P<title>\A[^\n.!?]+[.!?]*\s*)|(?P<paragraph>[^\n]+\s*)"
)

_BATCH_BYTES = 2**20
_MAX_WHITESPACE_RUN = 500_000
_SPAN_TYPE = "struct<name: string, start: bigint, end: bigint>"
_COUNTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "section_no": pa.int32(),
        "section": pa.string(),
        "start_char": pa.int64(),
        "end_char": pa.int64(),
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "doc_tokens": pa.int64(),
    }
)

_Span = tuple[str | None, int, int]


def _split_long_whitespace(text: str) -> list[str]:
    """Split text at whitespace runs long enough to overflow the pre-tokenization regex stack."""
    if len(text) <= _MAX_WHITESPACE_RUN:
        return [text]
    whitespace_runs = re.finditer(rf"\s{{2,{_MAX_WHITESPACE_RUN}}}", text)
    split_points = [
        run.end() for run in whitespace_runs if len(run[0]) == _MAX_WHITESPACE_RUN
    ]
    return [text[start:end] for start, end in pairwise([0, *split_points, len(text)])]


class _OffsetEncoder:
    """A byte-level BPE tokenizer that derives character offsets from each token's UTF-8 bytes."""

    def __init__(self, rank_data: bytes, word_pattern: str):
        entries = map(bytes.split, rank_data.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "sections", pat_str=word_pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._begun, self._continues = np.zeros(
            (2, self._encoding.n_vocab), dtype=np.int64
        )
        for token, rank in ranks.items():
            is_continuation = [byte & 0xC0 == 0x80 for byte in token]
            self._begun[rank] = is_continuation.count(False)
            self._continues[rank] = any(is_continuation[:1])

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end offset. Tokens may share a character."""
        chunks = (
            self._encoding.encode_to_numpy(part, disallowed_special=())
            for part in _split_long_whitespace(text)
        )
        token_ids = np.concatenate(list(chunks))
        ends = np.cumsum(self._begun[token_ids])
        return ends - self._begun[token_ids] - self._continues[token_ids], ends


def _spans_to_sections(
    spans: Iterable[_Span], text_length: int
) -> tuple[list[str | None], np.ndarray]:
    """Return the names and boundaries of sections that cover the text without gaps or overlaps."""
    names, bounds = [], [0]
    for name, start, end in sorted(spans, key=lambda span: span[1]):
        start = min(max(start, bounds[-1]), text_length)
        if start > bounds[-1]:
            names.append(None)
            bounds.append(start)
        names.append(name)
        bounds.append(min(max(end, start), text_length))
    if bounds[-1] < text_length or not names:
        names.append(None)
        bounds.append(text_length)
    return names, np.array(bounds)


def _assign_tokens_to_sections(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Assign tokens to sections and return each section's total and boundary-crossing counts."""
    first_section = np.searchsorted(bounds, starts, side="right") - 1
    last_section = np.searchsorted(bounds, ends, side="left") - 1
    crossing_indices = np.flatnonzero(first_section != last_section)
    assignments = (last_section if rule == "last" else first_section).copy()
    if rule == "largest":
        for i in crossing_indices:
            overlap_bounds = bounds[first_section[i] : last_section[i] + 2]
            assignments[i] += np.diff(overlap_bounds.clip(starts[i], ends[i])).argmax()
    n_sections = len(bounds) - 1
    return np.bincount(assignments, minlength=n_sections), np.bincount(
        assignments[crossing_indices], minlength=n_sections
    )


def concat_fields(
    df: DataFrame, fields: Mapping[str, Column], separator: str = "\n"
) -> DataFrame:
    """Concatenate named fields into ``text`` and record their spans in ``sections``.

    Null fields are treated as empty strings.
    """
    values = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    sections, start = [], lit(0)
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(struct(lit(name), start, end).cast(_SPAN_TYPE))
        start = end + len(separator)
    text = concat_ws(separator, *values)
    return df.select("doc_id", text.alias("text"), array(*sections).alias("sections"))


def attribute_tokens(
    docs: DataFrame,
    rank_file: str,
    sections: Column | re.Pattern = TITLE_AND_PARAGRAPHS_PATTERN,
    rule: str = "largest",
    word_pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Count tokens per section, returning one row per section of each document without a shuffle.

    ``rank_file`` is a ``tiktoken`` vocabulary. ``sections`` is either a regex whose named groups
    label its matches, or an array column of (name, start, end) structs with 0-based, end-exclusive
    character offsets. The output has ``doc_id``, ``section_no``, ``section``, ``start_char``,
    ``end_char``, ``n_tokens``, ``n_crossing`` (the boundary-crossing tokens assigned by ``rule``)
    and ``doc_tokens`` (the document total).

    Spans are clipped to the text, and those with a null bound are ignored. Where spans overlap, the
    one that starts first takes precedence, with ties broken by list order. Uncovered characters
    form sections with a null name, as does a null or empty text. Rows with null or duplicate ids
    are counted like any other. Whitespace runs are split every 500,000 characters, and no token
    crosses a split.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(rank_file).read_bytes()
    )
    pattern = sections if isinstance(sections, re.Pattern) else None

    def get_spans(
        text: str, explicit_spans: list[dict | None] | None
    ) -> Iterable[_Span]:
        if pattern:
            return (
                (match.lastgroup, *match.span()) for match in pattern.finditer(text)
            )
        spans = (tuple(span.values()) for span in explicit_spans or () if span)
        return (span for span in spans if None not in span[1:])

    def count_section_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            encoder = encoder or _OffsetEncoder(ranks_broadcast.value, word_pattern)
            rows = []
            for doc_id, text, explicit_spans in zip(*batch.to_pydict().values()):
                starts, ends = encoder.spans(text)
                names, bounds = _spans_to_sections(
                    get_spans(text, explicit_spans), len(text)
                )
                counts = _assign_tokens_to_sections(starts, ends, bounds, rule)
                section_stats = np.array([bounds[:-1], bounds[1:], *counts])
                for section_no, section in enumerate(
                    zip(names, *section_stats.tolist())
                ):
                    rows.append((doc_id, section_no, *section, len(starts)))
            yield pa.record_batch(list(zip(*rows)), schema=_COUNTS_SCHEMA)

    set_default_arrow_batch_size(docs.sparkSession)
    spans_col = (
        (lit(None) if pattern else sections)
        .cast(f"array<{_SPAN_TYPE}>")
        .alias("listed")
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"), text_or_empty(docs).alias("text"), spans_col
    )
    return input_df.mapInArrow(count_section_tokens, from_arrow_schema(_COUNTS_SCHEMA))
