"""Score texts for toxicity using positive-unlabelled (PU) learning.

Moderators confirm some documents as toxic, and the rest are unlabelled. The model is trained on the
positives against the unfiltered corpus, with a risk estimator that accounts for the class prior.

Spark counts terms over the whole corpus and selects as features those that are significantly more
common in the positives. A term is a word or a stem shared by several words, so word forms missing
from the positives are detected too. A numpy classifier is fitted on a bounded sample using this
small feature set, and then scores every text in full. A score depends only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm import pu_learning
from ordermart.llm.arrays import lists
from ordermart.llm.columns import nest_rows, unnest_rows
from ordermart.llm.pu_learning import SparseExamples, LinearModel
from ordermart.llm.runtime import (
    limit_arrow_batch_size,
    map_sub_batches,
    iter_sub_batches,
    make_text_udf,
)
from ordermart.llm.words import ALPHANUMERIC_PATTERN, WordBatch
from ordermart.sources.scratch import Scratch

# Stem lengths. Stems are fixed-length byte prefixes, which makes them language-independent.
_STEM_BYTES = (4, 6, 8)
# Feature selection thresholds: the log-likelihood ratio of a term's over-representation in the
# positives, and the estimated fraction of documents containing the term that are toxic.
_MIN_EVIDENCE = 4.0
_MIN_PRECISION = 0.3
# Number of candidate terms from the positives to count in the corpus, per requested feature.
_CANDIDATES_PER_FEATURE = 128
# Each weight's penalty is this divided by its term's squared evidence, so weak terms shrink most.
_REGULARIZATION = 3.0
# Further occurrences of a term in one text add nothing to its score.
_MAX_TERM_FREQUENCY = 3
_TERM_COUNT_SCHEMA = "term long, count long, least_word long, greatest_word long"


class ToxicityModel(NamedTuple):
    """A vocabulary of term hashes and the classifier that uses them as features."""

    vocabulary: pd.Index
    classifier: LinearModel


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_unlabelled: int = 200_000,
    max_features: int = 4_096,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using those with a ``doc_id`` in ``confirmed`` as positives.

    ``prior`` is the fraction of all documents that are toxic. The ``max_*`` arguments cap the model
    size and the training sample, which is drawn by hashing ids. Null, duplicate and unknown ids in
    ``confirmed`` are ignored. With no positives, every text scores the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    docs = docs.select("doc_id", "text")
    positive_ids = docs.select("doc_id").join(
        confirmed.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_ids = (
        positive_ids.distinct().orderBy(_deterministic_uniform()).limit(max_positives)
    )
    with Scratch(docs.sparkSession) as scratch:
        # At most max_positives ids are broadcast.
        positives = docs.join(F.broadcast(sampled_ids), "doc_id").groupBy("doc_id")
        positives = scratch.keep(positives.agg(F.max("text").alias("text")))
        n_positives = positives.count()
        n_docs = docs.count()
        if not n_positives:
            constant_model = LinearModel(np.zeros(0), np.log(prior / (1 - prior)))
            return ToxicityModel(pd.Index([], np.int64), constant_model)
        terms = _select_discriminative_terms(
            positives, docs, n_positives / n_docs, prior, max_features
        )
        vocabulary = pd.Index(terms["term"].to_numpy())
        sample = docs.where(_deterministic_uniform() < max_unlabelled / n_docs)
        examples = (
            _collect_examples(positives, vocabulary, max_positives),
            _collect_examples(sample, vocabulary, max_unlabelled),
        )
    penalties = _REGULARIZATION / terms["evidence"].to_numpy() ** 2
    return ToxicityModel(vocabulary, pu_learning.fit(*examples, prior, penalties))


def fit_on_labels(docs: DataFrame, labels: DataFrame, **limits: int) -> ToxicityModel:
    """Fit on a random sample's ``labels`` (``doc_id``, ``toxic``), using their mean as the prior.

    Documents labelled 0 count as unlabelled, and null labels are ignored.
    """
    toxic = F.col("toxic").cast("int")
    prior = labels.agg(F.avg(toxic)).first()[0] or 0.0
    return fit_toxicity(docs, labels.where(toxic == 1), prior, **limits)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the toxicity probability. Null texts are scored as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.classifier.probabilities(_vectorize_texts(model.vocabulary, texts))
        )

    return docs.withColumn(
        "score", make_text_udf(docs.sparkSession, score_batch, "double")("text")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return unnest_rows(
        score_toxicity(nest_rows(docs, "text"), model).where(F.col("score") < threshold)
    )


def _deterministic_uniform() -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1), so task retries draw the same sample."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)


def _select_discriminative_terms(
    positives: DataFrame,
    docs: DataFrame,
    positive_rate: float,
    prior: float,
    max_features: int,
) -> pa.Table:
    """Return the ``term`` hash and ``evidence`` of the terms that best distinguish the positives."""

    def log_likelihood_term(observed: Column, rate: float) -> Column:
        return F.nvl(
            observed * F.log(F.try_divide(observed, F.col("documents") * rate)),
            F.lit(0.0),
        )

    positive_counts = _find_shared_terms(positives)
    candidates = positive_counts.orderBy(F.desc("count"), "term")
    hashes = (
        candidates.limit(max_features * _CANDIDATES_PER_FEATURE)
        .toArrow()["term"]
        .to_numpy()
    )
    count_partition = partial(_count_documents, pd.Index(hashes))
    limit_arrow_batch_size(docs.sparkSession)
    corpus_counts = docs.select("text").mapInArrow(
        count_partition, "term long, documents long"
    )
    corpus_counts = corpus_counts.groupBy("term").agg(
        F.sum("documents").alias("documents")
    )

    n_positives = F.col("count")
    n_unlabelled = F.col("documents") - F.col("count")
    evidence = log_likelihood_term(n_positives, positive_rate) + log_likelihood_term(
        n_unlabelled, 1 - positive_rate
    )
    precision = prior * n_positives / F.col("documents") / positive_rate
    is_discriminative = (evidence >= _MIN_EVIDENCE) & (
        precision > max(_MIN_PRECISION, prior)
    )
    terms = positive_counts.join(corpus_counts, "term").where(is_discriminative)
    ranked = terms.select("term", evidence.alias("evidence")).orderBy(
        F.desc("evidence"), "term"
    )
    return ranked.limit(max_features).toArrow()


def _find_shared_terms(docs: DataFrame) -> DataFrame:
    """Return each ``term`` that occurs in more than one document, with its document ``count``.

    Stems that come from only one distinct word are dropped, as they are redundant with that word.
    """
    min_word_hash = F.min("least_word")
    max_word_hash = F.max("greatest_word")
    is_useful = (min_word_hash == F.col("term")) | (min_word_hash != max_word_hash)
    terms = map_sub_batches(docs, _count_terms, _TERM_COUNT_SCHEMA).groupBy("term")
    term_counts = terms.agg(F.sum("count").alias("count"), is_useful.alias("is_useful"))
    return term_counts.where("count > 1 AND is_useful").drop("is_useful")


def _extract_terms(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and term hashes of all words, followed by those of their stems."""
    whole_words = np.arange(len(words.text_of)), words.hashes()
    word_indices, terms = map(
        np.concatenate, zip(whole_words, *map(words.stems, _STEM_BYTES), strict=True)
    )
    return word_indices, terms.view(np.int64)


def _count_terms(rows: pa.RecordBatch) -> pa.RecordBatch:
    words = WordBatch(rows["text"], ALPHANUMERIC_PATTERN)
    word_indices, terms = _extract_terms(words)
    occurrences = pd.DataFrame(
        {
            "term": terms,
            "text": words.text_of[word_indices],
            "word": terms[word_indices],
        }
    )
    counts = occurrences.groupby("term", as_index=False, sort=False).agg(
        count=("text", "nunique"),
        least_word=("word", "min"),
        greatest_word=("word", "max"),
    )
    return pa.RecordBatch.from_pandas(counts, preserve_index=False)


def _vectorize_texts(
    vocabulary: pd.Index, texts: pa.Array, max_freq: int = _MAX_TERM_FREQUENCY
) -> SparseExamples:
    """Convert texts to sparse vocabulary features, capping term frequency at ``max_freq``."""
    words = WordBatch(texts, ALPHANUMERIC_PATTERN)
    word_indices, terms = _extract_terms(words)
    feature_ids = vocabulary.get_indexer(terms)
    in_vocabulary = feature_ids >= 0
    pairs = np.sort(
        words.text_of[word_indices[in_vocabulary]] << 32 | feature_ids[in_vocabulary]
    )
    pairs = np.append(
        pairs[:max_freq], pairs[max_freq:][pairs[max_freq:] != pairs[:-max_freq]]
    )
    return SparseExamples(len(texts), pairs >> 32, pairs & 0xFFFFFFFF)


def _count_documents(
    vocabulary: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for batch in batches:
        for batch_slice in iter_sub_batches(batch["text"]):
            np.add.at(
                counts,
                _vectorize_texts(vocabulary, batch["text"][batch_slice], 1).feature,
                1,
            )
    seen = counts > 0
    yield pa.record_batch(
        {"word": vocabulary.to_numpy()[seen], "documents": counts[seen]}
    )


def _collect_examples(
    docs: DataFrame, vocabulary: pd.Index, max_examples: int
) -> SparseExamples:
    def extract_features(texts: pa.Array) -> pa.Array:
        examples = _vectorize_texts(vocabulary, texts)
        return lists(examples.feature.astype(np.int32), examples.row, examples.count)

    features_udf = make_text_udf(docs.sparkSession, extract_features, "array<int>")
    # Materialize the features first, or Spark would push the limit down and gather the raw texts.
    with Scratch(docs.sparkSession) as scratch:
        rows = scratch.keep(
            docs.select(
                _deterministic_uniform().alias("lot"),
                features_udf("text").alias("features"),
            )
        )
        sample = (
            rows.orderBy("lot", "features")
            .limit(max_examples)
            .toArrow()["features"]
            .combine_chunks()
        )
    row_indices = pc.list_parent_indices(sample).to_numpy()
    return SparseExamples(len(sample), row_indices, sample.flatten().to_numpy())
