"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise feature interactions capture patterns that a linear model cannot, such as an insult that is
toxic only when a group is also mentioned. Terms include both words and their stems, so rare forms
of a word share learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    iter_chunk_ranges,
    find_run_offsets,
)
from tallyhouse.llm.factorization import FactorizationMachine, SparseRows
from tallyhouse.llm.labels import probability, get_valid_labels
from tallyhouse.llm.rows import store
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    annotate,
    map_batches,
    cache_per_worker,
)
from tallyhouse.llm.texts import PUNCTUATION_TABLE, Texts, Words
from tallyhouse.operators.skew import join_lookup
from tallyhouse.runtime import materialize, get_shuffle_partitions

_BUCKET_BITS = 22
_EXAMPLES_PER_TASK = 1000
_STEM_BYTES = (5, 7)
# In texts much longer than this, terms are weighted by relative frequency instead of raw count.
_SHORT_TEXT_WORDS = 100
# G-test critical value: a term independent of the label exceeds it with probability of about 1e-4.
_SIGNIFICANCE_THRESHOLD = 15.0
# Fraction of features reserved for the most frequent terms, which may matter only in interactions.
_COMMON_FRACTION = 1 / 16
# Terms that are not significant on their own are regularized toward zero weight to avoid overfitting.
_TELLING_PENALTY, _COMMON_PENALTY = 0.01, 30.0


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets selected as features and the factorization machine trained on them."""

    buckets: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        max_features: int = 2048,
        label_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
        **fit_kwargs,
    ) -> ToxicityModel:
        """Fit on a hash-based sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

        Each class gets half of that limit, so toxic examples are represented however rare they are; the bias
        is then corrected to the true class priors. Spark counts terms and selects up to ``max_features``.
        Only their values are collected for :meth:`FactorizationMachine.fit`, which receives ``fit_kwargs``.

        Null and conflicting labels are skipped, and labelled texts are deduplicated. Unless both classes
        have examples, the score is the smoothed positive rate, or 0.5 if there are no examples at all.
        """
        if max_examples < 2:
            raise ValueError("max_examples must leave room for both classes.")
        texts = docs.select(
            F.col(id_column).alias("id"), F.col(text_column).alias("text")
        )
        examples, log_odds_shift = _sample_examples(
            texts, get_valid_labels(labels, id_column, label_column), max_examples // 2
        )
        buckets, is_significant = _choose_buckets(examples, max_features)
        get_feature_lookup = cache_per_worker(
            docs.sparkSession, _build_feature_lookup, buckets
        )

        def featurize(texts: Texts) -> Columns:
            offsets, *arrays = _extract_features(texts, get_feature_lookup())
            return [pa.LargeListArray.from_arrays(offsets, values) for values in arrays]

        features_df = annotate(
            examples, "text", "features array<int>, values array<float>", featurize
        )
        table = features_df.drop("text").toArrow().sort_by("lot")
        features = table["features"].combine_chunks()
        values = table["values"].combine_chunks()
        offsets = lengths_to_offsets(features.value_lengths().to_numpy())
        rows = SparseRows(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        fit_kwargs.setdefault(
            "weight_penalty",
            np.where(is_significant, _TELLING_PENALTY, _COMMON_PENALTY),
        )
        model = FactorizationMachine.fit(
            rows, table["label"].to_numpy(), len(buckets), **fit_kwargs
        )
        return cls(buckets, replace(model, bias=model.bias - log_odds_shift))

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return ``docs`` with a ``score`` between 0 and 1, computed solely from each row's full text.

        Null and empty texts are scored as having no terms. Duplicate rows are each scored, and empty
        input returns no rows. An existing ``score`` column is replaced; all other columns pass through.
        """
        get_feature_lookup = cache_per_worker(
            docs.sparkSession, _build_feature_lookup, self.buckets
        )
        model = self.machine

        def score_texts(texts: Texts) -> Columns:
            return [
                probability(
                    model.log_odds(_extract_features(texts, get_feature_lookup()))
                )
            ]

        return annotate(docs, text_column, "score double", score_texts)

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        wrapped_df = docs.select(
            F.col(text_column).alias("text"), F.struct("*").alias("row")
        )
        return self.score(wrapped_df).filter(F.col("score") < threshold).select("row.*")


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, float]:
    """Return sampled distinct ``text`` and ``label`` rows with sort key ``lot``, and the sampling log-odds shift."""
    matched_labels = materialize(
        labels.join(texts.select("id").distinct(), "id", "left_semi")
    )
    class_counts = matched_labels.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    clean_df, toxic_df = (
        matched_labels.filter(F.col("label") == label).orderBy(F.xxhash64("id"))
        for label in (0, 1)
    )
    sampled_df = join_lookup(
        texts,
        clean_df.limit(max_per_class).union(toxic_df.limit(max_per_class)),
        ["id"],
    )
    deduped_df = (
        sampled_df.groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .drop("id")
        .distinct()
    )
    num_partitions = min(
        get_shuffle_partitions(texts.sparkSession),
        min(sum(class_counts), 2 * max_per_class) // _EXAMPLES_PER_TASK + 1,
    )
    examples = deduped_df.withColumn("lot", F.xxhash64("text", "label")).repartition(
        num_partitions, "lot"
    )
    return store(examples, "examples"), np.log(
        max(class_counts[0], max_per_class) / max(class_counts[1], max_per_class)
    )


def _choose_buckets(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top buckets by G statistic and by document frequency; return them with a significance mask."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = Texts.of(batch["text"])
        labels = batch["label"].to_numpy()
        label_bucket_pairs = []
        for start, end in iter_chunk_ranges(texts.bounds, CHUNK_BYTES):
            text_indices, buckets, _ = _count_pairs(
                *_hash_terms(Words(texts.part(start, end), PUNCTUATION_TABLE))
            )
            label_bucket_pairs.append((labels[start + text_indices], buckets))
        yield _count_pairs(*map(np.concatenate, zip(*label_bucket_pairs)))

    num_examples, num_toxic = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_toxic in (0, num_examples):
        return np.empty(0, np.int64), np.empty(0, bool)
    counts = store(
        map_batches(
            examples, "label int, bucket int, texts bigint", count_doc_frequencies
        )
        .groupBy("bucket")
        .agg(F.sum("texts").alias("texts"), F.expr("sum(texts * label)").alias("toxic"))
        .filter("texts > 1"),
        "term-counts",
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        num_toxic - toxic_freq, num_examples - doc_freq
    )
    counts = counts.withColumn(
        "g",
        2
        * (
            split_log_likelihood
            - _log_likelihood(F.lit(num_toxic), F.lit(num_examples))
        ),
    )
    num_common = int(max_features * _COMMON_FRACTION)
    common_df = counts.orderBy(F.desc("texts"), "bucket").limit(num_common)
    significant_df = (
        counts.filter(F.col("g") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(F.desc("g"), "bucket")
        .limit(max_features - num_common)
    )
    selected = common_df.union(significant_df).toArrow()
    buckets, indices = np.unique(selected["bucket"].to_numpy(), return_index=True)
    return buckets, selected["g"].to_numpy()[indices] >= _SIGNIFICANCE_THRESHOLD


def _log_likelihood(positives: Column, total: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``total`` labels at their observed rate of ``positives``."""
    return sum(
        F.when(count > 0, count * F.log(count / total)).otherwise(0)
        for count in (positives, total - positives)
    )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and stem occurrence."""
    text_indices, stems = words.owners(), map(words.stem_hashes, _STEM_BYTES)
    terms = [
        (text_indices, words.hashes()),
        *((text_indices[stemmed], hashes) for stemmed, hashes in stems),
    ]
    text_indices, term_hashes = map(np.concatenate, zip(*terms))
    return text_indices, (term_hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)


def _count_pairs(
    groups: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (group, item) pairs and their counts."""
    keys = np.sort(groups.astype(np.int64) << _BUCKET_BITS | items)
    run_offsets = find_run_offsets(keys)
    return *np.divmod(keys[run_offsets[:-1]], 1 << _BUCKET_BITS), np.diff(run_offsets)


def _build_feature_lookup(buckets: np.ndarray) -> np.ndarray:
    """Build a lookup table from hash bucket to feature index, with -1 for unselected buckets."""
    table = np.full(1 << _BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1))
    table[buckets] = np.arange(len(buckets))
    return table


def _extract_features(texts: Texts, feature_lookup: np.ndarray) -> SparseRows:
    words = Words(texts, PUNCTUATION_TABLE)
    text_indices, buckets = _hash_terms(words)
    features = feature_lookup[buckets]
    text_indices, features, counts = _count_pairs(
        text_indices[features >= 0], features[features >= 0]
    )
    values = np.sqrt(
        np.minimum(counts / (1 + words.counts[text_indices] / _SHORT_TEXT_WORDS), 1)
    )
    return SparseRows(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        features,
        values.astype(np.float32),
    )
