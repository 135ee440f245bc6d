"""Toxicity scoring with a k-nearest-neighbour classifier using exact TF-IDF cosine similarity.

A few abusive words make a long text toxic, but barely change its vector over the full vocabulary. As is usual for
nearest-neighbour text classifiers (Yang and Pedersen, 1997), feature selection therefore keeps only the terms
associated with the label. Document frequencies are computed over the whole corpus. The index of labelled examples
has a bounded size and is shipped to the tasks, so documents are scored without a shuffle.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, log, when, xxhash64

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.kernels.arrays import (
    byte_sizes,
    build_list_array,
    find_run_bounds,
    iter_chunk_slices,
    split_words,
    build_struct_array,
)
from tallyhouse.llm.kernels.block_max import BlockMaxIndex, SparseRows
from tallyhouse.llm.sampling import sample_per_label
from tallyhouse.llm.tasks import CHUNK_BYTES, Batches, map_batches, map_texts
from tallyhouse.session import workspace

TOXICITY_THRESHOLD = 0.7
NEIGHBOURS = 15

# A term is associated with the label if its G-test is significant (one-sided p < 0.0005) and its odds ratio is high.
_MIN_G_STATISTIC = 10.83
_MIN_ODDS_RATIO = 4
# A term is redundant if nearly all the toxic examples containing it already have this many stronger terms.
_ENOUGH_TERMS, _LEAST_NEEDY_SHARE = 8, 0.2
# Votes are weighted by cosine similarity to this power. A small smoothing term discounts distant neighbours.
_VOTE_POWER, _ABSTAINING_WEIGHT = 2, 0.1
_CALIBRATION_EXAMPLES = 4000
_EVIDENCE_EXAMPLES = 3
_PREDICTION_TYPE = "struct<score: double, evidence: array<struct<example_id: long, toxic: boolean, cosine: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: vocabulary, IDF weights, indexed examples and logistic calibration coefficients."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    calibration: np.ndarray | None = None

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's toxicity score, with its nearest examples as evidence."""
        counts = count_terms(texts, self.terms)
        nearest = self.search(tf_idf(counts, self.idf))
        is_evidence = (
            np.arange(len(nearest.rows)) - np.searchsorted(nearest.rows, nearest.rows)
            < _EVIDENCE_EXAMPLES
        )
        examples = nearest.terms[is_evidence]
        similarities = nearest.values[is_evidence]
        evidence = build_struct_array(
            example_id=self.example_ids[examples],
            toxic=self.is_toxic[examples],
            cosine=similarities,
        )
        scores = _sigmoid(self.votes(nearest, counts, len(texts)) @ self.calibration)
        return build_struct_array(
            score=scores,
            evidence=build_list_array(evidence, nearest.rows[is_evidence], len(texts)),
        )

    def search(self, vectors: SparseRows, *, of_examples: bool = False) -> SparseRows:
        """Return each row's nearest examples and their cosine similarities, most similar first.

        Set ``of_examples`` when the rows are the indexed examples themselves, to exclude self-matches.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start, stop in pairwise(find_run_bounds(vectors.rows)):
            row = vectors.rows[start]
            terms = vectors.terms[start:stop]
            weights = vectors.values[start:stop]
            examples, similarities, _ = self.index.nearest(
                terms, weights, self.neighbours + of_examples
            )
            selected = (
                np.flatnonzero(examples != row)[: self.neighbours]
                if of_examples
                else slice(None)
            )
            results.append(
                (
                    np.full_like(examples[selected], row),
                    examples[selected],
                    similarities[selected],
                )
            )
        return SparseRows(*map(np.concatenate, zip(*results)))

    def votes(
        self, nearest: SparseRows, counts: SparseRows, num_rows: int
    ) -> np.ndarray:
        """Build each row's calibration features: intercept, toxic vote share, and that share times the support.

        Support is the log of the number of matched words in the text, which cosine similarity alone ignores.
        """
        weights = nearest.values**_VOTE_POWER
        toxic_weight, total_weight = (
            np.bincount(nearest.rows, votes, num_rows)
            for votes in (weights * self.is_toxic[nearest.terms], weights)
        )
        toxic_share = toxic_weight / (total_weight + _ABSTAINING_WEIGHT)
        support = np.log(np.bincount(counts.rows, counts.values, num_rows).clip(1))
        return np.column_stack([np.ones(num_rows), toxic_share, toxic_share * support])


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 10_000,
    neighbours: int = NEIGHBOURS,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on a class-balanced sample of at most ``max_examples`` documents from ``labels`` (doc_id, toxic).

    Null labels and labels with no matching document are ignored. Conflicting labels for the same id or text resolve
    to toxic. Scores are calibrated to the proportion of toxic documents among all labelled ones. With no labels,
    every text scores 0.5.
    """
    resolved_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS label"))
    )
    with workspace(docs.sparkSession, "toxicity") as persist:
        matched_labels = persist(
            resolved_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample_hash = xxhash64(lit(seed), "doc_id")
        sampled_labels, label_counts = sample_per_label(
            matched_labels.withColumn("draw", sample_hash), max_examples
        )
        labelled_docs = docs.select("doc_id", sanitize_text().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        deduplicated = labelled_docs.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        examples = persist(
            deduplicated.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
            )
        )

        candidate_terms = _select_discriminative_terms(examples, max_terms)
        ids, is_toxic, counts = _collect_term_counts(examples, candidate_terms)
    term_mask = _select_nonredundant_terms(counts, is_toxic, len(candidate_terms))
    terms = candidate_terms.filter(term_mask)
    entry_mask = term_mask[counts.terms]
    counts = SparseRows(
        counts.rows[entry_mask],
        (term_mask.cumsum() - 1)[counts.terms[entry_mask]],
        counts.values[entry_mask],
    )

    order, counts = _sort_by_similarity(counts, len(ids))
    idf = _inverse_document_frequencies(docs, terms)
    index = BlockMaxIndex(tf_idf(counts, idf), len(terms))
    model = ToxicityModel(terms, idf, index, ids[order], is_toxic[order], neighbours)
    return replace(model, calibration=_calibrate(model, counts, label_counts, seed))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the nearest examples as ``evidence`` for every row.

    Duplicate rows are preserved. A text with no vocabulary terms, including a null or empty one, has no neighbours
    and scores the toxic rate among such examples. Ties between equally similar examples are broken deterministically.
    """
    return docs.select("doc_id", _prediction_column(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def count_terms(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Count the whole-word occurrences of each term in each text."""
    text_indices, words = split_words(texts)
    term_ids = pc.index_in(words, terms).fill_null(-1).to_numpy()
    return _build_count_matrix(text_indices[term_ids >= 0], term_ids[term_ids >= 0])


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors, weighting each term by ``(1 + ln count) * idf``."""
    weights = (1 + np.log(counts.values)) * idf[counts.terms]
    return counts._replace(
        values=weights / np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
    )


def _prediction_column(model: ToxicityModel) -> Column:
    return map_texts(sanitize_text(), model.judge, _PREDICTION_TYPE)


def _build_count_matrix(rows: np.ndarray, terms: np.ndarray) -> SparseRows:
    packed_keys, counts = np.unique((rows << 32) | terms, return_counts=True)
    return SparseRows(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the words that are significantly more common in toxic examples, by descending log-likelihood ratio."""

    def count_docs_by_label(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_chunk_slices(byte_sizes(batch["text"]), 4 * CHUNK_BYTES):
                text_indices, words = split_words(batch["text"][chunk])
                words = words.dictionary_encode()
                rows, terms, _ = _build_count_matrix(
                    text_indices, words.indices.to_numpy()
                )
                toxic_terms = terms[
                    batch["label"][chunk].to_numpy(zero_copy_only=False)[rows]
                ]
                doc_freqs, toxic_freqs = (
                    np.bincount(term_ids, minlength=len(words.dictionary))
                    for term_ids in (terms, toxic_terms)
                )
                yield pa.record_batch(
                    {
                        "term": words.dictionary,
                        "toxic": toxic_freqs,
                        "clean": doc_freqs - toxic_freqs,
                    }
                )

    def entropy(*counts: Column) -> Column:
        return sum(
            -when(count > 0, count * log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    total_toxic, total_clean = map(
        lit, examples.selectExpr("count_if(label)", "count_if(NOT label)").first()
    )
    partial_counts = map_batches(
        examples.select("text", "label"),
        count_docs_by_label,
        "term string, toxic long, clean long",
    )
    toxic, clean = F.sum("toxic"), F.sum("clean")
    gain = (
        entropy(total_toxic, total_clean)
        - entropy(toxic, clean)
        - entropy(total_toxic - toxic, total_clean - clean)
    )
    has_high_odds_ratio = toxic * (total_clean - clean) > _MIN_ODDS_RATIO * clean * (
        total_toxic - toxic
    )
    term_stats = partial_counts.groupBy("term").agg(
        (2 * gain).alias("g"), has_high_odds_ratio.alias("raises_odds")
    )
    top_terms = (
        term_stats.filter(f"raises_odds AND g >= {_MIN_G_STATISTIC}")
        .orderBy(desc("g"), "term")
        .take(max_terms)
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _collect_term_counts(
    examples: DataFrame, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the examples' ids, labels and term counts to the driver."""

    def compute_term_counts(texts: pa.Array) -> pa.Array:
        counts = count_terms(texts, terms)
        return build_list_array(
            build_struct_array(term=counts.terms, times=counts.values),
            counts.rows,
            len(texts),
        )

    counts_col = map_texts(
        col("text"), compute_term_counts, "array<struct<term: long, times: long>>"
    )
    table = (
        examples.select(col("doc_id").cast("long"), "label", counts_col.alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    count_lists = table["counts"].combine_chunks()
    entries = (
        column.to_numpy()
        for column in (
            pc.list_parent_indices(count_lists),
            *count_lists.flatten().flatten(),
        )
    )
    return table["doc_id"].to_numpy(), table["label"].to_numpy(), SparseRows(*entries)


def _select_nonredundant_terms(
    counts: SparseRows, is_toxic: np.ndarray, num_terms: int
) -> np.ndarray:
    """Return a mask of the terms that add coverage of the toxic examples, selected greedily, strongest first.

    This filters out the incidental words of a heavily duplicated toxic text.
    """
    entries = np.flatnonzero(is_toxic[counts.rows])
    entries = entries[np.argsort(counts.terms[entries], kind="stable")]
    term_mask = np.zeros(num_terms, bool)
    coverage = np.zeros(len(is_toxic), np.int64)
    for start, stop in pairwise(find_run_bounds(counts.terms[entries])):
        rows_with_term = counts.rows[entries[start:stop]]
        if np.mean(coverage[rows_with_term] < _ENOUGH_TERMS) >= _LEAST_NEEDY_SHARE:
            term_mask[counts.terms[entries[start]]] = True
            coverage[rows_with_term] += 1
    return term_mask


def _sort_by_similarity(
    counts: SparseRows, num_rows: int
) -> tuple[np.ndarray, SparseRows]:
    """Sort rows by number of terms, then first term, to tighten the block-max bounds.

    Return the sort order and the reordered counts.
    """
    row_starts = find_run_bounds(counts.rows)[:-1]
    first_terms = np.zeros(num_rows, np.int64)
    first_terms[counts.rows[row_starts]] = counts.terms[row_starts]
    order = np.lexsort((first_terms, np.bincount(counts.rows, minlength=num_rows)))
    remapped_rows = np.argsort(order)[counts.rows]
    entry_order = np.argsort(remapped_rows, kind="stable")
    return order, SparseRows(
        remapped_rows[entry_order],
        counts.terms[entry_order],
        counts.values[entry_order],
    )


def _inverse_document_frequencies(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF over all documents. Term id ``len(terms)`` holds the total document count."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            doc_freqs[-1] += len(batch)
            for chunk in iter_chunk_slices(byte_sizes(batch["text"]), CHUNK_BYTES):
                doc_freqs += np.bincount(
                    count_terms(batch["text"][chunk], terms).terms,
                    minlength=len(doc_freqs),
                )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        docs.select(sanitize_text().alias("text")),
        count_doc_frequencies,
        "term long, texts long",
    )
    totals = dict(partial_counts.groupBy("term").sum("texts").collect())
    doc_freqs = np.array([totals.get(term, 0) for term in range(len(terms) + 1)])
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _calibrate(
    model: ToxicityModel, counts: SparseRows, label_counts: dict[bool, int], seed: int
) -> np.ndarray:
    """Fit Platt scaling on the examples' leave-one-out votes, reweighted to the true class proportions."""
    sample_mask = (
        np.random.default_rng(seed).permutation(len(model.is_toxic))
        < _CALIBRATION_EXAMPLES
    )
    counts = SparseRows(*(column[sample_mask[counts.rows]] for column in counts))
    features = model.votes(
        model.search(tf_idf(counts, model.idf), of_examples=True),
        counts,
        len(sample_mask),
    )[sample_mask]
    labels = model.is_toxic[sample_mask].astype(np.int64)
    class_counts = np.array([label_counts.get(label, 0) for label in (False, True)])
    weights = (
        class_counts[labels]
        / class_counts.sum()
        * len(labels)
        / np.bincount(labels)[labels]
    )

    # Newton's method. The L2 penalty keeps the coefficients finite when the classes are perfectly separable.
    coefficients = np.zeros(features.shape[1])
    penalty = 0.05 * np.eye(features.shape[1])
    for _ in range(50):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (scores - labels)) + penalty @ coefficients
        step = np.linalg.solve(
            (features.T * weights * scores * (1 - scores)) @ features + penalty,
            gradient,
        )
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
