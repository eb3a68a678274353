"""Word-level language identification with code-switching detection.

A conditional random field scores words by their affixes, character n-grams and lexicon entries, and learns transition
weights between languages. Each document has only one label, so code-switched training texts are synthesized by
concatenating word spans from the documents.
"""

import random
from collections import Counter
from collections.abc import Sequence
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tallyhouse.llm import crf
from tallyhouse.llm.batches import (
    to_python_list,
    build_list_array,
    sizes_to_offsets,
    sizes_to_group_indices,
    apply_text_udf,
    concat_ranges,
    find_runs,
    split_words,
)
from tallyhouse.llm.columns import let, sanitize_text, with_struct_fields
from tallyhouse.operators.skew import join_lookup

UNDETERMINED = "und"

_HASH_BITS = 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_PREFIX = np.uint32(0x51ED270B)
_SUFFIX = np.uint32(0x2545F491)
_LEXICON_MIN_COUNT = 3
_LONGEST_RUN, _RUNS_PER_TEXT = 40, 4
_RESULT_SCHEMA = """struct<lang_pred: string, score: double,
    segments: array<struct<lang: string, first_word: bigint, n_words: bigint>>>"""


class LanguageModel(NamedTuple):
    languages: list[str]
    lexicon: dict[str, int]
    field: crf.CRFWeights


def train(
    labelled_df: DataFrame, sample_size: int = 1000, excerpt_length: int = 400
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `sample_size` rows, using up to `excerpt_length` code points of each.

    Rows are sampled by a hash of doc_id and text, stratified evenly by language; allow about 200 rows per language.
    Duplicate rows count once, and rows with a null language or no letters are skipped. If no rows remain, the model's
    only language is `und`.
    """
    sample = _stratified_sample(labelled_df, sample_size, excerpt_length).collect()
    languages = sorted({lang for lang, _ in sample}) or [UNDETERMINED]
    words, labels, words_per_text = _synthesize_code_switched_texts(
        [(languages.index(lang), text.split()) for lang, text in sample]
    )
    word_counts = Counter(_decode_words(_extract_letter_code_points(words)))
    frequent_words = sorted(
        word
        for word, count in word_counts.items()
        if word and count >= _LEXICON_MIN_COUNT
    )
    lexicon = {
        word: feature_id
        for feature_id, word in enumerate(frequent_words, 1 << _HASH_BITS)
    }
    features, _ = _extract_features(pa.array(words, pa.string()), lexicon)
    shape = len(languages), (1 << _HASH_BITS) + len(lexicon)
    return LanguageModel(
        languages,
        lexicon,
        crf.fit([features], labels, words_per_text, shape, passes=25, penalty=3),
    )


def predict_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `segments` to each row, based only on its full `text`.

    `lang_pred` is the language with the largest expected fraction of the text's letters, and `score` is that fraction.
    Ties are broken alphabetically. `segments` lists runs of words in the same language, with zero-based word indices.
    Texts that are null or have no letters get `und`, score 0 and no segments. Duplicate rows get identical results.
    Existing columns with these three names are overwritten, and all others are preserved.
    """
    return with_struct_fields(
        docs_df, apply_text_udf(docs_df, partial(_predict_batch, model), _RESULT_SCHEMA)
    )


def _stratified_sample(
    labelled_df: DataFrame, sample_size: int, excerpt_length: int
) -> DataFrame:
    """Return (lang, excerpt) for the rows whose hashes have the lowest expected rank within their language."""
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)

    def extract_excerpt(text: Column) -> Column:
        return substring(
            text,
            row_hash % greatest(length(text) - excerpt_length, lit(1)) + 1,
            excerpt_length,
        )

    valid_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("doc_id", "text", "lang")
    lang_counts_df = valid_df.groupBy("lang").agg(
        approx_count_distinct(row_hash).alias("n")
    )
    ranked_df = join_lookup(valid_df, lang_counts_df, ["lang"]).withColumn(
        "turn", row_hash / 2.0**63 * col("n")
    )
    candidates_df = ranked_df.filter(col("turn") < sample_size).select(
        "turn", "lang", let(sanitize_text(), extract_excerpt).alias("excerpt")
    )
    return (
        candidates_df.distinct()
        .orderBy(*candidates_df.columns)
        .limit(sample_size)
        .select(col("lang").cast("string"), "excerpt")
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words, words_per_text = split_words(texts)
    features, n_letters = _extract_features(words, model.lexicon)
    probabilities = model.field.probabilities([features], words_per_text)
    word_to_text = sizes_to_group_indices(words_per_text)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    letter_counts = np.array(
        [
            np.bincount(word_to_text, row * n_letters, len(texts))
            for row in probabilities
        ],
        float,
    )
    has_letter = letter_counts.sum(axis=0) > 0

    labels = probabilities.argmax(axis=0)
    starts, sizes = find_runs(word_to_text, labels)
    starts, sizes = (
        starts[has_letter[word_to_text[starts]]],
        sizes[has_letter[word_to_text[starts]]],
    )
    segments = pa.StructArray.from_arrays(
        [
            lang_names.take(labels[starts]),
            starts - sizes_to_offsets(words_per_text)[word_to_text[starts]],
            sizes,
        ],
        ["lang", "first_word", "n_words"],
    )
    return pa.StructArray.from_arrays(
        [
            lang_names.take(
                np.where(has_letter, letter_counts.argmax(axis=0), len(model.languages))
            ),
            np.round(
                letter_counts.max(axis=0)
                / np.where(has_letter, letter_counts.sum(axis=0), 1),
                4,
            ),
            build_list_array(
                segments, np.bincount(word_to_text[starts], minlength=len(texts))
            ),
        ],
        ["lang_pred", "score", "segments"],
    )


def _synthesize_code_switched_texts(
    sample: Sequence[tuple[int, list[str]]],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split labelled texts into spans and shuffle them into new texts. Return (words, labels, words per text)."""
    rng, spans = random.Random(0), []
    for label, words in sample:
        while words:
            size = rng.randint(1, _LONGEST_RUN)
            spans.append((label, words[:size]))
            words = words[size:]
    rng.shuffle(spans)
    sizes = np.array([len(words) for _, words in spans], int)
    labels = np.repeat(np.array([label for label, _ in spans], int), sizes)
    return (
        [word for _, words in spans for word in words],
        labels,
        np.bincount(sizes_to_group_indices(sizes) // _RUNS_PER_TEXT),
    )


def _extract_features(
    words: pa.Array, lexicon: dict[str, int]
) -> tuple[crf.Features, np.ndarray]:
    """Return the features of each distinct word and the letter count of every word."""
    forms = words.dictionary_encode()
    code_points = _extract_letter_code_points(to_python_list(forms.dictionary))
    ends = np.flatnonzero(code_points == ord(" "))
    sizes = np.diff(ends, prepend=-1) - 1
    starts = ends - sizes

    lexicon_ids = np.fromiter(
        map(lexicon.get, _decode_words(code_points), repeat(-1)), int
    )
    feature_forms = [np.flatnonzero(lexicon_ids >= 0)]
    feature_ids = [lexicon_ids[lexicon_ids >= 0]]
    # Hash of the character n-gram starting at each position.
    ngram_hashes = np.zeros_like(code_points)
    for n in range(1, _LONGEST_AFFIX + 1):
        ngram_hashes = ngram_hashes * np.uint32(0x01000193) + np.roll(
            code_points, 1 - n
        )
        eligible_forms = np.flatnonzero(sizes >= n)
        feature_forms += [eligible_forms, eligible_forms]
        feature_ids += [
            _hash_to_bucket(ngram_hashes[starts[eligible_forms]] ^ _PREFIX),
            _hash_to_bucket(ngram_hashes[ends[eligible_forms] - n] ^ _SUFFIX),
        ]
        if n <= _LONGEST_GRAM:
            ngram_counts = np.maximum(sizes - n + 1, 0)
            feature_forms.append(sizes_to_group_indices(ngram_counts))
            feature_ids.append(
                _hash_to_bucket(ngram_hashes[concat_ranges(starts, ngram_counts)])
            )
    form_ids = forms.indices.to_numpy()
    return (
        crf.Features(
            form_ids,
            len(sizes),
            np.concatenate(feature_forms),
            np.concatenate(feature_ids),
        ),
        sizes[form_ids],
    )


def _extract_letter_code_points(words: list[str]) -> np.ndarray:
    """Return the code points of the words' lowercased letters, with a space after each word."""
    code_points = np.frombuffer(
        " ".join([*words, ""]).lower().encode("utf-32-le"), "<u4"
    )
    return code_points[
        np.char.isalpha(code_points.view("<U1")) | (code_points == ord(" "))
    ]


def _decode_words(code_points: np.ndarray) -> list[str]:
    return code_points.tobytes().decode("utf-32-le").split(" ")[:-1]


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)
