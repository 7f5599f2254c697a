"""Detect licences in documents using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so templates are compared with passages: regions of
text dense in template bigrams, either whole or split into paragraphs, lines or sentences. With n
bigrams in a passage and m in a template, Dice is at most 2 min(n, m) / (n + m). This gives a length
filter: only templates in a size range around n can reach the threshold, so only those are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_run_offsets
from tallyhouse.llm.license_templates import Template, common_templates
from tallyhouse.llm.tasks import Columns, annotate, cache_per_worker
from tallyhouse.llm.texts import PUNCTUATION_TABLE, Texts, Words, pair_hashes

MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES_SCHEMA = (
    "matches array<struct<license string, dice double, start bigint, end bigint>>"
)
# Spelling variants mapped to their canonical form.
_SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "https": "http",
}
# In UTF-8: the no-break space, the copyright sign, and typographic spaces, dashes and quotes.
_MULTIBYTE_PUNCTUATION = (
    re.compile(rb"\xc2[\xa0\xa9]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)
# Maximum number of consecutive out-of-vocabulary bigrams within a passage, e.g. from a name.
_MAX_GAP = 8
_FILTER_BITS = 20
# Prevents floating-point rounding from narrowing the size bounds.
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    threshold: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Annotate ``docs`` with the licences detected in each text, using :func:`common_templates` by default.

    Adds ``matches``, the passages that reach ``threshold``, in order, with licence, Dice coefficient and
    character offsets; and the best match's ``license`` and ``dice``, or null if nothing matches. When
    passages overlap, the one with the most shared bigrams is kept. Ties in the coefficient go to the earlier
    template and the earlier passage. Bigrams are counted with multiplicity. No shuffle is needed.

    Null and empty texts have no matches, and texts are scanned in full. Duplicate rows are each
    annotated, and an empty input returns no rows. Existing columns with the same names as the added ones
    are overwritten, and all others pass through.
    """
    templates = common_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0, up to 1.")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Templates may have {MAX_TEMPLATE_BYTES} bytes; scan for more in several passes."
        )
    get_matcher = cache_per_worker(
        docs.sparkSession,
        _TemplateMatcher,
        [tuple(template) for template in templates],
        threshold,
    )
    annotated_df = annotate(
        docs, text_column, _MATCHES_SCHEMA, lambda texts: get_matcher().scan(texts)
    )
    best_match = F.expr(
        "get(matches, int(array_position(matches.dice, array_max(matches.dice))) - 1)"
    )
    return annotated_df.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


class _TemplateMatcher:
    """A matcher that stores licence templates as bags of bigrams, indexed by size."""

    def __init__(self, templates: list[tuple[str, str, str]], threshold: float):
        self._threshold = threshold
        self._licenses = [license_id for license_id, _, _ in templates]
        self._bags = _bags([text for _, text, _ in templates])
        self._phrases = [
            _hash_phrase(Texts.of([required_phrase]))
            for _, _, required_phrase in templates
        ]
        sizes = np.array([bag.total() for bag in self._bags], np.int64)
        self._by_size = np.argsort(sizes)
        self._sizes = sizes[self._by_size]
        self._vocabulary = np.array(sorted(set().union(*self._bags)), np.uint64)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[_filter_slots(self._vocabulary)] = True

    def scan(self, texts: Texts) -> Columns:
        """Scan ``texts`` and return the ``matches`` column of ``_MATCHES_SCHEMA``."""
        words, hashes, bigrams = _tokenize_and_hash(texts)
        text_ids = words.owners()
        hit_idx = np.flatnonzero(self._filter[_filter_slots(bigrams)])
        hit_idx = hit_idx[
            np.isin(bigrams[hit_idx], self._vocabulary)
            & (text_ids[hit_idx] == text_ids[hit_idx + 1])
        ]

        scored_passages = []
        for start, end, candidates in self._within_size_bounds(
            *_find_passages(texts, words, text_ids, hit_idx)
        ):
            if best := self._best(
                hashes[start : end + 1].tobytes(),
                Counter(bigrams[start:end].tolist()),
                candidates,
            ):
                scored_passages.append((*best, start, end))
        is_covered = np.zeros(len(bigrams), bool)
        passages_by_text = {}
        for _, dice, license_id, start, end in sorted(
            scored_passages, key=lambda match: (-match[0], -match[1])
        ):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                passages_by_text.setdefault(text_ids[start], []).append(
                    (words.starts[start], words.ends[end], license_id, dice)
                )

        matches = [[]] * len(texts)
        for text_idx, passages in passages_by_text.items():
            starts, ends, licenses, coefficients = zip(*sorted(passages))
            offsets = texts.character_offsets(
                text_idx, np.array([starts, ends]) - words.origins[text_idx]
            )
            matches[text_idx] = list(zip(licenses, coefficients, *offsets.tolist()))
        return [matches]

    def _within_size_bounds(
        self, starts: np.ndarray, ends: np.ndarray, hit_counts: np.ndarray
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield passages with the templates that pass the length filter. Overlap cannot exceed ``hit_counts``."""
        sizes, threshold = ends - starts, self._threshold
        lower_bounds = np.searchsorted(
            self._sizes, sizes * threshold / (2 - threshold) - _EPSILON
        )
        upper_bounds = np.searchsorted(
            self._sizes, 2 * hit_counts / threshold - sizes + _EPSILON, "right"
        )
        for i in np.flatnonzero(lower_bounds < upper_bounds):
            yield starts[i], ends[i], sorted(
                self._by_size[lower_bounds[i] : upper_bounds[i]].tolist()
            )

    def _best(
        self, word_hashes: bytes, bag: Counter, candidates: list[int]
    ) -> tuple[int, float, str] | None:
        """Return the best template's bigram overlap, Dice coefficient and licence, or None if none qualifies."""
        best = None
        for template_idx in candidates:
            if self._phrases[template_idx] in word_hashes:
                overlap = (bag & self._bags[template_idx]).total()
                dice = 2 * overlap / (bag.total() + self._bags[template_idx].total())
                if dice >= self._threshold and (best is None or dice > best[1]):
                    best = overlap, dice, self._licenses[template_idx]
        return best


def _find_passages(
    texts: Texts, words: Words, text_ids: np.ndarray, hit_idx: np.ndarray
) -> np.ndarray:
    """Return three rows: each distinct passage's start and end bigram index and in-vocabulary bigram count."""
    gaps = np.diff(hit_idx, prepend=0)
    region_ids = np.cumsum(
        (gaps > _MAX_GAP + 1) | (np.diff(text_ids[hit_idx], prepend=0) != 0)
    )
    offsets = words.starts[hit_idx] - text_ids[hit_idx] - 1
    data = texts.data
    line_ends = np.flatnonzero(data == ord("\n"))
    sentence_ends = np.flatnonzero((data[:-1] == ord(".")) & (data[1:] <= ord(" ")))
    # A paragraph ends at a line with no words, though the line may contain comment markers.
    words_before = np.searchsorted(words.starts - text_ids - 1, line_ends)
    paragraph_ends = line_ends[1:][words_before[1:] == words_before[:-1]]

    segmentations = [
        np.searchsorted(ends, offsets)
        for ends in (paragraph_ends, line_ends, sentence_ends)
    ]
    passages = []
    for segment_ids in (region_ids, np.cumsum(gaps > 1), *segmentations):
        bounds = find_run_offsets(region_ids, segment_ids)
        passages.append(bounds[:-1] << 32 | bounds[1:])
    starts, ends = np.divmod(np.unique(np.concatenate(passages)), 1 << 32)
    return np.stack([hit_idx[starts], hit_idx[ends - 1] + 1, ends - starts])


def _tokenize_and_hash(texts: Texts) -> tuple[Words, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the words, word hashes and bigram hashes."""
    data = texts.data.tobytes()
    for pattern in _MULTIBYTE_PUNCTUATION:
        data = pattern.sub(lambda match: b" " * len(match[0]), data)
    words = Words(Texts(np.frombuffer(data, np.uint8), texts.bounds), PUNCTUATION_TABLE)
    hashes = words.hashes()
    spelling_hashes = Words(
        Texts.of([*_SPELLINGS, *_SPELLINGS.values()]), PUNCTUATION_TABLE
    ).hashes()
    for variant, canonical in spelling_hashes.reshape(2, -1).T:
        hashes[hashes == variant] = canonical
    return words, hashes, pair_hashes(hashes[:-1], hashes[1:])


def _bags(texts: list[str]) -> list[Counter]:
    return [Counter(_tokenize_and_hash(Texts.of([text]))[2].tolist()) for text in texts]


def _hash_phrase(text: Texts) -> bytes:
    return _tokenize_and_hash(text)[1].tobytes()


def _filter_slots(bigrams: np.ndarray) -> np.ndarray:
    return (bigrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
