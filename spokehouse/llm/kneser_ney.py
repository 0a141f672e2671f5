"""Two interpolated Kneser-Ney bigram models, for negative (class 0) and positive (class 1) text.

A bigram backs off to its second word's continuation count, the number of distinct words that
precede it. The continuation probability is factored into P(stem) * P(word | stem), so an unseen
word form falls back to its stem.

Independently estimated models would differ on every rare n-gram by chance, and that noise would
outweigh the few informative n-grams. Class-specific counts are therefore kept only for
*discriminative* n-grams, which are significantly more frequent in positive text. For all other
n-grams, both classes back off to their pooled counts.

All counting runs in Spark. Only the most frequent words and bigrams, up to fixed limits, are collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    greatest,
    inline,
    least,
    lit,
    log,
    shiftright,
    sign,
    struct,
)

from spokehouse.llm.tasks import (
    Columns,
    decode_texts,
    map_batches,
    lengths_to_offsets,
    split_text_batches,
    encode_utf8,
)
from spokehouse.runtime.scratch import materialize

DISCOUNT = 0.75
STEM_BYTES = 4
MAX_WORDS = 200_000
MAX_PAIRS = 500_000

# Minimum positive-to-negative frequency ratio and minimum G statistic for a discriminative n-gram.
DISCRIMINATIVE_RATIO = 3.0
DISCRIMINATIVE_EVIDENCE = 16.0

_CLASSES = ("ordinary", "marked")
_WORD_BITS = 32
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def _word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word keys (high bits: stem hash, low bits: word hash) and text offsets. Key 0 ends each text."""
    tokenized = [
        [*text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split(), b""]
        for text in decode_texts(texts)
    ]
    words = [word for tokens in tokenized for word in tokens]
    stems = np.fromiter(
        map(crc32, map(itemgetter(slice(STEM_BYTES)), words)), np.int64, len(words)
    )
    keys = stems << _WORD_BITS | np.fromiter(map(crc32, words), np.int64, len(words))
    return keys, lengths_to_offsets([len(tokens) for tokens in tokenized])


def _stem_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> _WORD_BITS << _WORD_BITS


def _words_and_stems(keys: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(keys, np.roll(keys, 1)), (_stem_keys(keys), np.roll(keys, 1))]


@dataclass(frozen=True)
class Vocabulary:
    """Maps frequent words to ids. An out-of-vocabulary word falls back to its stem, then to the last id."""

    keys: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def __len__(self) -> int:
        return len(self.keys) + 1

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        word_ids = self._index.get_indexer(keys)
        word_ids[word_ids < 0] = self._index.get_indexer(_stem_keys(keys[word_ids < 0]))
        return word_ids % len(self)

    def pairs(self, keys: np.ndarray) -> np.ndarray:
        """Encode bigrams with the previous word's id in the high bits. A text's end marker also starts the next."""
        word_ids = self.numbers(keys)
        return np.roll(word_ids, 1) << _WORD_BITS | word_ids


def _split_pairs(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(bigrams, 1 << _WORD_BITS)


@dataclass(frozen=True)
class ClassModels:
    """Bigram models, one row per class: P(word | previous) = direct[pair] + backoff[previous] * continuation[word]."""

    vocabulary: Vocabulary
    pairs: np.ndarray
    direct: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        prev_ids, word_ids = _split_pairs(bigrams)
        indices = self._index.get_indexer(bigrams)
        probs = self.backoff[:, prev_ids] * self.continuation[:, word_ids]
        probs[:, indices >= 0] += self.direct[:, indices[indices >= 0]]
        return probs

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log-likelihood per word for each class and text, counting the end marker as a word."""
        keys, offsets = _word_keys(texts)
        log_probs = np.log(self.probabilities(self.vocabulary.pairs(keys)))
        return np.add.reduceat(log_probs, offsets[:-1], axis=1) / np.diff(offsets)


def _is_discriminative(doc_counts: dict[int, int]) -> Column:
    """Test whether an n-gram is significantly more frequent in the positive class.

    Near duplicates repeat an n-gram in the same context, so it must also follow many distinct words.
    """
    negative, positive = map(col, _CLASSES)
    prior = (doc_counts.get(1, 0) + 1) / (sum(doc_counts.values()) + 2)
    g_statistic = 2 * sum(
        count * log(greatest(count, lit(1)) / (expected_rate * (negative + positive)))
        for count, expected_rate in ((negative, 1 - prior), (positive, prior))
    )
    has_diverse_contexts = 2 * bit_count("contexts") >= least(positive, lit(64))
    return (
        has_diverse_contexts
        & (g_statistic >= DISCRIMINATIVE_EVIDENCE)
        & (positive * (1 - prior) >= DISCRIMINATIVE_RATIO * negative * prior)
    )


def _count_occurrences(
    keys: np.ndarray,
    prev_words: np.ndarray,
    doc_indices: np.ndarray,
    labels: np.ndarray,
) -> Columns:
    """Return distinct keys, their counts by class, and a bitmask of their preceding words in positive text."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_indices = doc_indices[order]
    run_starts = np.flatnonzero(
        np.append(True, (np.diff(keys) != 0) | (np.diff(doc_indices) != 0))
    )
    context_masks = np.bitwise_or.reduceat(1 << prev_words[order] % 64, run_starts)
    is_positive = labels[doc_indices[run_starts]]
    counts = np.frexp(np.bitwise_count(context_masks.view(np.uint64)))[1]
    distinct_keys, key_starts = np.unique(keys[run_starts], return_index=True)
    class_counts = (
        np.add.reduceat(counts * class_mask, key_starts)
        for class_mask in (1 - is_positive, is_positive)
    )
    return (
        distinct_keys,
        *class_counts,
        np.bitwise_or.reduceat(context_masks * is_positive, key_starts),
    )


def _count_ngrams(
    labelled: DataFrame, extract_ngrams: Callable, is_discriminative: Column
) -> DataFrame:
    """Count each n-gram ``key`` by class, and flag discriminative n-grams in the ``telling`` column.

    A document contributes 1, plus 1 for each doubling of the number of distinct words preceding the
    n-gram, so long texts and repeated lines do not dominate. ``extract_ngrams`` maps word keys to
    pairs of arrays: n-gram keys and their preceding words.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            words, offsets = _word_keys(batch["text"])
            doc_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            for keys, prev_words in extract_ngrams(words):
                yield _count_occurrences(
                    keys, prev_words, doc_indices, batch["label"].to_numpy()
                )

    texts = labelled.select(encode_utf8("text").alias("text"), "label")
    partial_counts = map_batches(
        texts, count_batches, "key long, ordinary long, marked long, contexts long"
    )
    aggregations = [
        *(F.sum(name).alias(name) for name in _CLASSES),
        bit_or("contexts").alias("contexts"),
    ]
    return materialize(
        partial_counts.groupBy("key")
        .agg(*aggregations)
        .select("key", *_CLASSES, is_discriminative.alias("telling"))
    )


def _collect_top_ngrams(
    counts: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect keys, class counts and discriminative flags for up to ``limit`` top n-grams with a count above 1."""
    total = col("ordinary") + col("marked")
    min_count, cumulative_ngrams = 2, 0
    for count, n_ngrams in sorted(
        counts.groupBy(total).count().collect(), reverse=True
    ):
        cumulative_ngrams += n_ngrams
        if cumulative_ngrams > limit:
            min_count = max(min_count, count + 1)
    top_ngrams = counts.where(total >= min_count).toArrow().sort_by("key")
    return (
        top_ngrams["key"].to_numpy(),
        np.array([top_ngrams[name].to_numpy() for name in _CLASSES]),
        top_ngrams["telling"].to_numpy(),
    )


def _word_totals(bigram_counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Return, by class and word, the total count of bigrams starting with the word and its continuation count."""
    context = struct(lit(0), shiftright("key", _WORD_BITS), *_CLASSES)
    continuation = struct(
        lit(1), col("key") % (1 << _WORD_BITS), *(sign(name) for name in _CLASSES)
    )
    struct_type = "struct<role: int, word: bigint, ordinary: bigint, marked: bigint>"
    exploded = bigram_counts.select(
        inline(array(context.cast(struct_type), continuation.cast(struct_type)))
    )
    role, word, *counts = (
        column.to_numpy()
        for column in exploded.groupBy("role", "word").sum(*_CLASSES).toArrow()
    )
    totals = np.zeros((2, len(_CLASSES), vocab_size))
    totals[role, :, word] = np.column_stack(counts)
    return totals


def _sum_by_context(
    values: np.ndarray, contexts: np.ndarray, n_contexts: int
) -> np.ndarray:
    return np.array(
        [np.bincount(contexts, class_values, n_contexts) for class_values in values],
        float,
    )


def _apply_discount(
    counts: np.ndarray,
    is_discriminative: np.ndarray,
    contexts: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, by class, each n-gram's discounted conditional probability and each context's backoff weight."""
    n_contexts = totals.shape[1]
    class_counts = counts * is_discriminative
    class_probs = (
        np.maximum(class_counts - DISCOUNT, 0) / np.maximum(totals, 1)[:, contexts]
    )
    pooled_totals = (totals - _sum_by_context(class_counts, contexts, n_contexts)).sum(
        axis=0
    )
    pooled_probs = (
        np.maximum((counts - class_counts).sum(axis=0) - DISCOUNT, 0)
        / np.maximum(pooled_totals, 1)[contexts]
    )
    direct = (
        class_probs
        + (1 - _sum_by_context(class_probs, contexts, n_contexts))[:, contexts]
        * pooled_probs
    )
    return direct, 1 - _sum_by_context(direct, contexts, n_contexts)


def _within_group_probabilities(
    counts: np.ndarray, is_discriminative: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Return, by class, each n-gram's probability given its group, backing off to a uniform distribution."""
    group_sizes = np.bincount(groups)
    direct, backoff = _apply_discount(
        counts,
        is_discriminative,
        groups,
        _sum_by_context(counts, groups, len(group_sizes)),
    )
    return direct + (backoff / group_sizes)[:, groups]


def fit_class_models(
    labelled: DataFrame, max_words: int = MAX_WORDS, max_pairs: int = MAX_PAIRS
) -> ClassModels:
    """Fit both models from the ``text`` and ``label`` columns."""
    is_discriminative = _is_discriminative(
        dict(labelled.groupBy("label").count().collect())
    )
    keys, _, discriminative_words = _collect_top_ngrams(
        _count_ngrams(labelled, _words_and_stems, is_discriminative), max_words
    )
    vocabulary = Vocabulary(keys)
    discriminative_words = np.append(discriminative_words, False)

    bigram_counts = _count_ngrams(
        labelled,
        lambda words: [(vocabulary.pairs(words), np.roll(words, 2))],
        is_discriminative,
    )
    bigrams, counts, discriminative_bigrams = _collect_top_ngrams(
        bigram_counts, max_pairs
    )
    context_totals, continuation_counts = _word_totals(bigram_counts, len(vocabulary))

    word_to_stem = np.append(vocabulary.numbers(_stem_keys(keys)), len(keys))
    stems, groups = np.unique(word_to_stem, return_inverse=True)
    stem_counts = _sum_by_context(continuation_counts, groups, len(stems))
    stem_probs = _within_group_probabilities(
        stem_counts, discriminative_words[stems], np.zeros_like(stems)
    )
    # P(word | stem) can differ between classes only if the stem occurs in both.
    discriminative_forms = discriminative_words & stem_counts.all(axis=0)[groups]
    continuation = stem_probs[:, groups] * _within_group_probabilities(
        continuation_counts, discriminative_forms, groups
    )

    prev_ids, word_ids = _split_pairs(bigrams)
    discriminative_bigrams = (
        discriminative_bigrams
        | discriminative_words[word_ids]
        | discriminative_words[word_to_stem[word_ids]]
    )
    return ClassModels(
        Vocabulary(keys),
        bigrams,
        *_apply_discount(counts, discriminative_bigrams, prev_ids, context_totals),
        continuation,
    )
