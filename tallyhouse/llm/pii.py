"""PII detection and redaction.

Regexes detect email addresses, IPv4 addresses, card numbers and international phone numbers. A conditional random
field (CRF) over word shapes adds entities that depend on shape and context, such as names, addresses and secrets.
It is trained on a small labelled table and tags every word of every text using Viterbi decoding.
"""

import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from tallyhouse.llm import crf
from tallyhouse.llm.batches import (
    to_python_list,
    sizes_to_offsets,
    sizes_to_group_indices,
    apply_text_udf,
    concat_ranges,
    find_runs,
    split_words,
)
from tallyhouse.llm.columns import WORD_PATTERN, sanitize_text

BASE_KINDS = ("email", "ip", "card", "phone")
# Context cue words, grouped by the topic they signal. The tagger sees only the shape of all other words.
_NON_PII_TOPIC = "nothing personal"
_CUE_WORDS_BY_TOPIC = {
    "person": "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra dear",
    "name": "name named signed",
    "home": "address lives",
    "way": "street avenue road lane drive boulevard",
    "birth": "born birth birthday dob",
    "number": "ssn social security number passport iban account",
    "line": "call phone tel fax mobile reach host ip",
    "secret": "token password passwd secret key api_key apikey access_token bearer",
    _NON_PII_TOPIC: "commit checksum hash version",
}
TOPIC_BY_CUE = {
    word: topic
    for topic, words in _CUE_WORDS_BY_TOPIC.items()
    for word in words.split()
}

_HASH_BITS = 14
# Context window: the relative positions that contribute features to each word.
_CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
_BOUNDARY_PUNCTUATION = "\"'<>[]{},.;:!?"
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool


class Tagger(NamedTuple):
    """A trained CRF tagger. Label 0 is non-PII text, and label n is `kinds[n - 1]`."""

    kinds: list[str]
    field: crf.CRFWeights


def train(labelled_df: DataFrame, max_rows: int = 5000) -> Tagger:
    """Train a tagger on up to `max_rows` rows, sampled by hash.

    Each row has a short `text` and `spans`, an array of (kind, start, end). Null texts and span lists are treated as
    empty, and spans with a null field are ignored. A tagger trained without spans tags nothing.
    """
    rows = (
        labelled_df.select(sanitize_text().alias("text"), "spans")
        .orderBy(xxhash64("text"), "text")
        .limit(max_rows)
        .collect()
    )
    valid_spans = [
        [span for span in spans or [] if span and None not in span] for _, spans in rows
    ]
    kinds = sorted({span["kind"] for spans in valid_spans for span in spans})
    labels = [
        next(
            (
                kinds.index(s["kind"]) + 1
                for s in spans
                if s["start"] < word.end() and word.start() < s["end"]
            ),
            0,
        )
        for (text, _), spans in zip(rows, valid_spans)
        for word in re.finditer(WORD_PATTERN, text)
    ]
    words, words_per_text = split_words(
        pa.array([text for text, _ in rows], pa.string())
    )
    features = _extract_features(words, words_per_text)
    shape = (len(kinds) + 1, len(_CONTEXT_OFFSETS) << _HASH_BITS)
    return Tagger(
        kinds,
        crf.fit(
            features,
            np.array(labels, int),
            words_per_text,
            shape,
            passes=100,
            penalty=0.5,
        ),
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add `spans`, an array of (kind, start, end, is_base), with end-exclusive code point offsets into `text`.

    Spans are sorted by start, then in `BASE_KINDS` order, with tagger spans last. Regex spans may overlap and are
    always kept; a tagger span is dropped if a regex span contains it. Null or empty texts have no spans, and duplicate
    rows get identical results. An existing `spans` column is replaced, and all other columns are preserved.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(tagger, texts), _SPANS_TYPE)

    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, is_base: boolean>>"
    )
    return docs.withColumn("spans", apply_text_udf(docs, detect_batch, return_type))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each `detect_pii` span in `text` with a placeholder such as `<EMAIL>`; overlapping spans share one.

    All rows are returned. Texts without spans, including nulls, are unchanged.
    """
    return docs.withColumn(
        "text",
        coalesce(
            apply_text_udf(docs, partial(_redact_texts, tagger), "string"), "text"
        ),
    )


def find_regex_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches of each base kind that pass its validator."""
    for kind, (pattern, is_valid) in zip(BASE_KINDS, _PATTERNS, strict=True):
        yield from (
            Span(kind, *match.span(), True)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_valid_ipv4(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_valid_card_number(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Each pattern runs in linear time: a failed email or IP candidate is not rescanned from its next character.
_PATTERNS: list[tuple[re.Pattern, Callable[[str], bool]]] = [
    (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: "@" in match,
    ),
    (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_valid_ipv4),
    (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_valid_card_number),
    (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= sum(map(str.isdigit, match)) <= 15,
    ),
]


def _detect_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    runs_by_row = _predict_tagged_runs(tagger, texts)
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in {*np.flatnonzero(may_match).tolist(), *runs_by_row}:
        text = texts[row].as_py()
        spans = list(find_regex_spans(text))
        if row in runs_by_row:
            word_spans = [word.span() for word in re.finditer(WORD_PATTERN, text)]
            spans += [
                _trim_span(text, kind, word_spans[first][0], word_spans[last][1])
                for kind, first, last in runs_by_row[row]
            ]
        base_end = 0
        for span in sorted(spans, key=lambda span: span.start):
            if span.is_base:
                base_end = max(base_end, span.end)
            if span.is_base or span.end > max(base_end, span.start):
                spans_by_row[row].append(span)
    return spans_by_row


def _predict_tagged_runs(
    tagger: Tagger, texts: pa.Array
) -> dict[int, list[tuple[str, int, int]]]:
    """Map each tagged row to its runs of words sharing a PII label, as (kind, first word index, last word index)."""
    words, words_per_text = split_words(texts)
    labels = tagger.field.best_labels(
        _extract_features(words, words_per_text), words_per_text
    )
    row_indices = sizes_to_group_indices(words_per_text)
    row_offsets = sizes_to_offsets(words_per_text)
    runs_by_row = defaultdict(list)
    for start, size in zip(*find_runs(row_indices, labels)):
        first = start - row_offsets[row := int(row_indices[start])]
        if labels[start] and _has_pii_evidence(
            words[start - min(first, -min(_CONTEXT_OFFSETS)) : start],
            words[start : start + size],
        ):
            runs_by_row[row].append(
                (tagger.kinds[labels[start] - 1], first, first + size - 1)
            )
    return runs_by_row


def _has_pii_evidence(left_context: pa.Array, run: pa.Array) -> bool:
    """Check for a digit in the run or a cue word in or before it. Capitalization and punctuation are not enough."""
    context_words = (
        word.strip(string.punctuation).lower()
        for word in left_context.to_pylist() + run.to_pylist()
    )
    has_cue = any(
        TOPIC_BY_CUE.get(word, _NON_PII_TOPIC) != _NON_PII_TOPIC
        for word in context_words
    )
    return has_cue or any(char.isdigit() for word in run.to_pylist() for char in word)


def _trim_span(text: str, kind: str, start: int, end: int) -> Span:
    trimmed = text[start:end].lstrip(_BOUNDARY_PUNCTUATION)
    return Span(
        kind,
        end - len(trimmed),
        end - len(trimmed) + len(trimmed.rstrip(_BOUNDARY_PUNCTUATION)),
        False,
    )


def _redact_texts(tagger: Tagger, texts: pa.Array) -> pa.Array:
    """Return each text with its PII spans replaced by placeholders, or null if it has no spans."""

    def replace_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    pairs = zip(texts, _detect_spans(tagger, texts))
    return pa.array(
        [
            replace_spans(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ],
        pa.string(),
    )


def _extract_features(
    words: pa.Array, words_per_text: np.ndarray
) -> list[crf.Features]:
    """Build one feature group per context offset. A form is a (cue, shape) pair; the last form is boundary padding."""
    encoded_words = words.dictionary_encode()
    masked_words = pc.replace_substring_regex(
        encoded_words.dictionary, r"\p{Lu}", "X"
    ).cast(pa.binary())
    shapes = (
        b" ".join([*to_python_list(masked_words), b""])
        .translate(_WORD_SHAPE_TABLE)
        .split(b" ")[:-1]
    )
    normalized_words = pc.ascii_lower(
        pc.ascii_trim(encoded_words.dictionary, string.punctuation)
    ).cast(pa.string())
    cues = pc.if_else(
        pc.is_in(normalized_words, pa.array(list(TOPIC_BY_CUE))), normalized_words, ""
    )
    forms = pc.binary_join_element_wise(
        cues, pa.array(shapes, pa.string()), " "
    ).dictionary_encode()
    form_features = [
        _build_feature_names(*form.split(" "))
        for form in to_python_list(forms.dictionary)
    ] + [["no word"]]
    feature_form_ids = sizes_to_group_indices(
        np.array([len(names) for names in form_features])
    )
    feature_ids = np.array(
        [zlib.crc32(name.encode()) for names in form_features for name in names]
    ) % (1 << _HASH_BITS)

    word_form_ids = forms.indices.to_numpy()[encoded_words.indices.to_numpy()]
    positions = concat_ranges(0, words_per_text)
    lengths = np.repeat(words_per_text, words_per_text)
    context_form_ids = (
        np.where(
            (0 <= positions + offset) & (positions + offset < lengths),
            np.roll(word_form_ids, -offset),
            len(form_features) - 1,
        )
        for offset in _CONTEXT_OFFSETS
    )
    return [
        crf.Features(
            form_ids,
            len(form_features),
            feature_form_ids,
            feature_ids + (i << _HASH_BITS),
        )
        for i, form_ids in enumerate(context_form_ids)
    ]


def _build_feature_names(cue: str, shape: str) -> list[str]:
    trimmed_shape = shape.strip(_BOUNDARY_PUNCTUATION)
    short_shape = re.sub(r"(.)\1+", r"\1", trimmed_shape)
    char_classes = "".join(sorted(set(trimmed_shape)))
    length_bucket = len(trimmed_shape).bit_length()
    return [
        f"cue {cue}",
        f"topic {TOPIC_BY_CUE.get(cue)}",
        f"brief {short_shape[:8]}",
        f"exact {trimmed_shape if 'x' not in trimmed_shape and len(trimmed_shape) <= 16 else ''}",
        f"signs {char_classes} {length_bucket}",
        f"digits {min(trimmed_shape.count('d'), 12)}",
        f"edges {shape[0] if shape[0] in _BOUNDARY_PUNCTUATION else ''} {shape[-1] if shape[-1] in _BOUNDARY_PUNCTUATION else ''}",
    ]
