"""Lexicon-based toxicity scoring, with fuzzy matching and context weights that distinguish quotation from abuse.

Training selects the words and stems that predict toxic documents, estimates the strength of each term and its
misspellings, and fits a logistic regression on the evidence. A text's evidence is the sum of each hit's strength
multiplied by its context weight.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from axlewise.llm import blocks
from axlewise.llm.frames import (
    BroadcastFunction,
    nest_input_columns,
    apply_in_blocks,
    labelled_sample,
    restore_input_columns,
    store,
    utf8,
)
from axlewise.llm.lexicon import (
    MAX_EDITS,
    MAX_ENDING_LETTERS,
    MAX_TERM_LETTERS,
    STEM_MARK,
    Lexicon,
)
from axlewise.llm.toxic_terms import ContextWeights, Words

# Priors: the odds that a word is a toxic term, the probability that a term makes a text toxic, and the decay per edit.
_PRIOR_ODDS = 1 / 300
_PRIOR_STRENGTH = 0.95
_PRIOR_PER_EDIT = 0.9
_MIN_STRENGTH = 0.1
_MIN_STEM_LETTERS = 3
_MIN_STEM_FORMS = 3
_NEARLY_ALL = 0.9
_CREDIT_ROUNDS, _MIN_CREDIT = 4, 0.1
# Prior intercept and slope. Without labels, one full-strength hit scores just above 0.5.
_PRIOR_CURVE = np.array([-4.0, 6.0])
_CURVE_PENALTY = 0.1 * np.eye(2)
_TYPICAL_WORDS = 400
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. ``strengths`` is indexed by term and edit distance; ``harmless`` lists false fuzzy matches."""

    lexicon: Lexicon
    strengths: np.ndarray
    harmless: list[str]
    context: ContextWeights
    curve: np.ndarray


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    context: ContextWeights = ContextWeights(),
    max_rows: int = 20_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_rows`` documents whose ``doc_id`` has a ``label`` of 0 or 1.

    The lexicon contains the words or stems in ``known_terms`` at full strength, plus at most ``max_terms`` learned
    terms. Terms are learned only if both classes are present in the sample.
    """
    sample = store(
        labelled_sample(documents, labels, max_rows).withColumn(
            "document", F.monotonically_increasing_id()
        )
    )
    row_count, toxic_count = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (toxic_count + 0.1) / (row_count + 1)
    learned_terms = (
        _learn_terms(sample, base_rate, max_terms)
        if 0 < toxic_count < row_count
        else {}
    )
    term_strengths = learned_terms | {term.lower(): 1.0 for term in known_terms}
    lexicon = Lexicon(
        sorted(term_strengths, key=lambda term: (-term_strengths[term], term))
    )

    hit_type = "struct<word: string, term: long, edits: long, weight: double>"
    matches = apply_in_blocks(
        partial(_list_hits, lexicon, context),
        f"words long, hits array<{hit_type}>",
        _to_valid_utf8("text"),
    )
    examples = (
        sample.select("label", matches.alias("found"))
        .select("label", "found.*")
        .toArrow()
    )
    is_toxic = examples["label"].to_numpy()
    hits_per_text = examples["hits"].combine_chunks()
    text_indices = hits_per_text.value_parent_indices().to_numpy()
    hits = (
        pa.RecordBatch.from_struct_array(hits_per_text.flatten())
        .to_pandas()
        .assign(text=text_indices, label=is_toxic[text_indices])
    )

    edit_factors, allowlist = _calibrate_fuzzy_matches(
        hits, len(term_strengths), base_rate
    )
    strengths = (
        np.array([term_strengths[term] for term in lexicon.terms])[:, None]
        * edit_factors
    )
    hits = hits[~hits["word"].isin(allowlist)]
    hit_arrays = (
        hits["text"].to_numpy(),
        strengths[hits["term"], hits["edits"]],
        hits["weight"].to_numpy(),
    )
    coefficients = _fit_logistic_regression(
        _features(*hit_arrays, examples["words"].to_numpy()), is_toxic
    )
    return ToxicityModel(lexicon, strengths, allowlist, context, coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the contributing ``toxic_words``, lowercased but otherwise as written.

    The score depends only on ``text``, so duplicate rows get the same score. Null or empty text is scored as having no
    hits, and invalid UTF-8 is treated as a word separator. Empty input gives empty output.
    """
    scorer = BroadcastFunction(documents.sparkSession, partial(_score, model))
    prediction = apply_in_blocks(
        scorer,
        "score double, toxic_words array<string>",
        _to_valid_utf8("text"),
        block_bytes=2 << 20,
    )
    return restore_input_columns(
        nest_input_columns(documents, judged=prediction).select("row", "judged.*"),
        "score",
        "toxic_words",
    )


def _to_valid_utf8(column: str) -> Column:
    return utf8(F.make_valid_utf8(column))


def _learn_terms(
    sample: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Return the most predictive words and stems, each mapped to the probability that it makes a document toxic."""
    distinct_words = apply_in_blocks(
        lambda texts: Words(texts).distinct(), "array<string>", _to_valid_utf8("text")
    )
    document_words = sample.select(
        "document", "label", F.explode(distinct_words).alias("word")
    )
    word_len = F.length("word")
    stems = [
        F.when(
            word_len - suffix_len >= _MIN_STEM_LETTERS,
            F.concat(F.left("word", word_len - suffix_len), F.lit(STEM_MARK)),
        )
        for suffix_len in range(1, MAX_ENDING_LETTERS + 1)
    ]
    term = F.explode(F.array("word", *stems)).alias("term")

    toxic, clean = F.col("toxic"), F.col("clean")
    log_odds = toxic * log(
        1 - _PRIOR_STRENGTH + _PRIOR_STRENGTH / base_rate
    ) + clean * log(1 - _PRIOR_STRENGTH)
    excess_rate = (toxic / (toxic + clean) - base_rate) / (1 - base_rate)
    strength = excess_rate / (1 + F.exp(-log_odds) / _PRIOR_ODDS)
    has_min_support = ~F.col("term").endswith(STEM_MARK) | (
        F.col("forms") >= _MIN_STEM_FORMS
    )
    candidates = (
        document_words.groupBy("word")
        .agg(
            F.count_if(F.col("label") == 1).alias("toxic"),
            F.count_if(F.col("label") == 0).alias("clean"),
        )
        .select(term, toxic, clean)
        .dropna()
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.count_if(toxic > 0).alias("forms"),
        )
        .where(
            (strength >= _MIN_STRENGTH)
            & has_min_support
            & (F.length("term") <= MAX_TERM_LETTERS)
        )
        .orderBy(log_odds.desc(), "term")
        .limit(max_terms)
    )
    # Recount distinct toxic documents: the counts above include a document once per form of a stem.
    postings = (
        document_words.where(F.col("label") == 1)
        .select("document", term)
        .join(F.broadcast(candidates), "term")
        .groupBy("term", clean)
        .agg(F.collect_set("document").alias("documents"))
        .withColumn("toxic", F.size("documents"))
        .where(strength >= _MIN_STRENGTH)
        .select(
            "term", strength.alias("strength"), F.explode("documents").alias("document")
        )
        .toArrow()
        .to_pandas()
    )
    postings = postings[
        ~postings["term"].isin(
            _find_redundant_stems(postings["term"].value_counts().to_dict())
        )
    ].copy()

    # Each toxic document splits one unit of credit among its terms, in proportion to their current credit. This prunes
    # words that only co-occur with a toxic term, such as the rare words in a heavily duplicated toxic text.
    postings["credit"] = postings["strength"]
    for _ in range(_CREDIT_ROUNDS):
        share = postings["credit"] / postings.groupby("document")["credit"].transform(
            "sum"
        )
        postings["credit"] = share.groupby(postings["term"]).transform("sum")
    return (
        postings[postings["credit"] >= _MIN_CREDIT]
        .groupby("term")["strength"]
        .first()
        .to_dict()
    )


def _find_redundant_stems(doc_freqs: dict[str, int]) -> list[str]:
    """Return the stems for which a more specific term has nearly the same document frequency."""

    def is_redundant(stem: str) -> bool:
        longer_terms = (
            term
            for term in doc_freqs
            if term != stem and term.startswith(stem.removesuffix(STEM_MARK))
        )
        return any(
            doc_freqs[term] >= _NEARLY_ALL * doc_freqs[stem] for term in longer_terms
        )

    return [
        term for term in doc_freqs if term.endswith(STEM_MARK) and is_redundant(term)
    ]


def _calibrate_fuzzy_matches(
    hits: pd.DataFrame, term_count: int, base_rate: float
) -> tuple[np.ndarray, list[str]]:
    """Return a strength multiplier per term and edit distance, and an allowlist of false-positive fuzzy matches."""
    fuzzy_hits = hits[hits["edits"] > 0].drop_duplicates(["text", "word"])
    labels_by_word = fuzzy_hits.groupby("word")["label"]
    clean_counts = labels_by_word.size() - labels_by_word.sum()
    allowlist = clean_counts.index[
        clean_counts > np.maximum(labels_by_word.sum(), 1)
    ].tolist()

    candidates = fuzzy_hits[~fuzzy_hits["word"].isin(allowlist)]
    counts = np.zeros((2, term_count, MAX_EDITS + 1))
    np.add.at(counts, (candidates["label"], candidates["term"], candidates["edits"]), 1)
    precision = (counts[1] + _PRIOR_PER_EDIT ** np.arange(MAX_EDITS + 1)) / (
        counts.sum(axis=0) + 1
    )
    threshold = (1 + base_rate) / 2
    return np.where(precision > threshold, precision, 0.0), allowlist


def _features(
    texts: np.ndarray,
    strengths: np.ndarray,
    weights: np.ndarray,
    word_counts: np.ndarray,
) -> np.ndarray:
    """Build the feature matrix: an intercept and the log evidence per text. ``texts`` holds each hit's text index.

    Longer texts contain more benign matches, so a hit's odds are discounted by text length. Full-strength hits are
    unaffected.
    """
    length_penalty = np.maximum(word_counts / _TYPICAL_WORDS, 1)[texts]
    evidence = np.bincount(
        texts,
        weights * strengths / (strengths + (1 - strengths) * length_penalty),
        len(word_counts),
    )
    return np.column_stack((np.ones(len(word_counts)), np.log1p(evidence)))


def _predict_probability(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features * coefficients).sum(axis=1) / 2)) / 2


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression using damped Newton steps, with L2 regularization toward the prior coefficients."""
    coefficients = _PRIOR_CURVE
    for _ in range(_NEWTON_STEPS):
        probs = _predict_probability(features, coefficients)
        gradient = features.T @ (probs - labels) + _CURVE_PENALTY @ (
            coefficients - _PRIOR_CURVE
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + _CURVE_PENALTY, gradient
        )
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients


def _list_hits(lexicon: Lexicon, context: ContextWeights, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    hits = words.hits(lexicon, context)
    hit_structs = blocks.to_struct_array(
        word=hits.word, term=hits.term, edits=hits.edits, weight=hits.weight
    )
    return blocks.to_struct_array(
        words=words.counts, hits=words.per_text(hit_structs, hits.text)
    )


def _score(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    hits = words.hits(model.lexicon, model.context)
    is_allowlisted = pc.is_in(
        hits.word, pa.array(model.harmless, pa.string())
    ).to_numpy(zero_copy_only=False)
    strengths = np.where(is_allowlisted, 0, model.strengths[hits.term, hits.edits])
    scores = _predict_probability(
        _features(hits.text, strengths, hits.weight, words.counts), model.curve
    )
    toxic_words = words.per_text(
        hits.word.filter(strengths > 0), hits.text[strengths > 0]
    )
    return blocks.to_struct_array(score=scores.round(9), toxic_words=toxic_words)
