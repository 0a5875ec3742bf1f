"""Document toxicity scoring based on abusive clauses.

A lexicon assigns each word a class, ``abuse_grammar`` scores each clause, and logistic regression maps the document
total to a probability. Labelled documents are used to extend the lexicon with insults in any language, as words or
stems, and to fit the regression. Without labels, only the grammar's built-in English cues are recognised.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    count,
    crc32,
    exp,
    explode,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
)

from shelfcast.functions.columns import aliased_columns
from shelfcast.llm.abuse_grammar import (
    CUES,
    INSULT,
    OTHER,
    VIOLENCE,
    build_clause_scorer,
)
from shelfcast.llm.batches import Words, build_byte_lookup, flatten_to_bytes, map_texts
from shelfcast.llm.transducers import Scorer
from shelfcast.runtime import ship_modules_with_tasks, staging

ship_modules_with_tasks(__name__)

MAX_TRAINING_DOCS = 20_000
MAX_TERMS = 5_000

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
_WORD_BYTES = build_byte_lookup(rb"[0-9a-z\x80-\xFF]")
_CLAUSE_END_BYTES = build_byte_lookup(rb"[.!?;\n]")
_STEM_LENGTHS = range(3, 10)
# Insult occurrences needed to fully cover a toxic document, and the maximum that a single term can contribute.
_ENOUGH_INSULTS, _MAX_USES = 6, 4
# Insults also have benign uses. A term's odds of occurring in a toxic document must be this many times the baseline.
_MIN_ODDS_RATIO = 7
_MIN_DOCUMENTS = 3
# Bottom-k MinHash size: training texts are treated as duplicates if their k smallest word hashes match.
_COPY_HASHES = 4
# Pseudo-counts that regularise the regression when labels are scarce, as (evidence, toxic count, total count).
_PRIOR_COUNTS = [(0.0, 0.1, 10), (1.0, 0.5, 2), (3.0, 4.5, 5)]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults with their strengths (a trailing * matches any suffix) and the logistic regression coefficients.

    ``background`` is the evidence per word from benign uses in clean documents, used to normalise for document length.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    background: float = 0.0
    intercept: float = -4.5
    slope: float = 4.9

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_docs: int = MAX_TRAINING_DOCS,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Fit on a hash-based sample of at most ``max_docs`` documents from ``labels`` (``doc_id``, ``toxic``).

        The lexicon is selected from the top ``max_terms`` candidates. Labels with a null id or value are ignored.
        Exact and most near duplicates with the same label count once, so their words are not mistaken for insults.
        """
        labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        sample_df = (
            labels_by_doc.agg(*aliased_columns(toxic="int(bool_or(boolean(toxic)))"))
            .orderBy(xxhash64("doc_id"))
            .limit(max_docs)
        )
        labelled_df = docs.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
        with staging(docs.sparkSession) as materialize:
            min_hashes = F.slice(
                sort_array(array_distinct(transform(_extract_words(), crc32))),
                1,
                _COPY_HASHES,
            )
            examples = labelled_df.groupBy(
                xxhash64(min_hashes, "toxic").alias("example"), "toxic"
            )
            examples = materialize(examples.agg(*aliased_columns(text="min(text)")))
            model = cls(_learn_insults(materialize(_count_words(examples)), max_terms))
            evidence_rows = (
                examples.select("toxic", model._evidence().alias("found"))
                .select("toxic", "found.*")
                .collect()
            )
        clean_rows = [row for row in evidence_rows if not row.toxic]
        background = math.fsum(row.evidence for row in clean_rows) / (
            1 + sum(row.n_words for row in clean_rows)
        )
        observations = sorted(
            (row.evidence / (1 + background * row.n_words), row.toxic, 1)
            for row in evidence_rows
        )
        return cls(
            model.insults,
            background,
            *_fit_logistic_regression(observations + _PRIOR_COUNTS),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` (0 to 1), ``evidence`` and ``n_clauses`` (matched clause count) columns.

        Each row is scored independently on its full ``text``. Null or empty text has no evidence and scores lowest.
        """
        stats = self._evidence()
        normalised_evidence = stats["evidence"] / (
            1 + self.background * stats["n_words"]
        )
        score = 1 / (
            1 + exp(-(self.intercept + self.slope * log1p(normalised_evidence)))
        )
        return docs.withColumns(
            {
                "score": score,
                "evidence": stats["evidence"],
                "n_clauses": stats["n_clauses"],
            }
        )

    def _evidence(self) -> Column:
        scorer = build_clause_scorer()
        insults = dict(self.insults)
        return_type = "struct<evidence: double, n_clauses: long, n_words: long>"
        return map_texts(
            "text", lambda texts: _score_clauses(texts, insults, scorer), return_type
        )


def _score_clauses(
    texts: pa.Array, insults: Mapping[str, float], scorer: Scorer
) -> pa.StructArray:
    """Score only clauses containing an insult or violence term, as the grammar has no accepting path for the others."""
    texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"[^\x00-\x7F{_WORD_CHARACTERS}]", " "
    )
    words = Words.of(texts, _WORD_BYTES)
    classes, strengths = _classify_words(
        words.vocabulary.cast(pa.large_string()), insults
    )
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(
            flatten_to_bytes(texts)[0].tobytes().translate(_CLAUSE_END_BYTES), np.bool_
        )
    )
    clause_offsets = np.union1d(
        words.bounds, np.searchsorted(words.first_bytes, delimiter_offsets)
    )
    trigger_positions = np.flatnonzero(
        np.isin(classes, [INSULT, VIOLENCE])[words.codes]
    )
    candidate_clauses = np.unique(
        np.searchsorted(clause_offsets, trigger_positions, "right") - 1
    )
    clause_codes = (
        words.codes[clause_offsets[i] : clause_offsets[i + 1]]
        for i in candidate_clauses
    )
    weights = np.array(
        [
            scorer.total_weight(classes[codes].tolist(), strengths[codes].tolist())
            for codes in clause_codes
        ]
    )
    text_indices = words.texts_at(clause_offsets[candidate_clauses])
    evidence = np.bincount(text_indices, weights, len(texts))
    match_counts = np.bincount(text_indices[weights > 0], None, len(texts))
    fields = {
        "evidence": evidence.astype(float),
        "n_clauses": match_counts,
        "n_words": words.counts(),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _classify_words(
    vocabulary: pa.Array, insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's class and strength. Cues take precedence, then learned words, then the longest stem."""
    lexicon = {term: (INSULT, strength) for term, strength in insults.items()}
    lexicon.update(
        (word, (word_class, 1.0))
        for word_class, cues in CUES.items()
        for word in cues.split()
    )
    terms = pa.array(list(lexicon), vocabulary.type)
    wildcard = pa.scalar("*", vocabulary.type)
    term_indices = pc.index_in(vocabulary, terms)
    for length in sorted(
        {len(term) - 1 for term in lexicon if term.endswith("*")}, reverse=True
    ):
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stem_patterns = pc.binary_join_element_wise(
            stems, pa.scalar("", vocabulary.type), wildcard
        )
        term_indices = pc.coalesce(term_indices, pc.index_in(stem_patterns, terms))
    classes, strengths = map(np.array, zip(*lexicon.values(), (OTHER, 0.0)))
    term_indices = term_indices.fill_null(-1).to_numpy()
    return classes[term_indices], strengths[term_indices]


def _extract_words() -> Column:
    return regexp_extract_all(lower("text"), lit(f"[{_WORD_CHARACTERS}]+"), 0)


def _count_words(examples_df: DataFrame) -> DataFrame:
    words_df = examples_df.select(
        "example", "toxic", explode(_extract_words()).alias("word")
    )
    return words_df.groupBy("example", "toxic", "word").agg(
        *aliased_columns(uses=f"least(count(*), {_MAX_USES})")
    )


def _learn_insults(word_counts_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Learn insults from terms overrepresented in toxic documents. Only those terms' counts are collected to the driver."""
    totals_df = word_counts_df.groupBy("word").agg(
        *aliased_columns(toxic="sum(uses * toxic)", clean="sum(uses * (1 - toxic))")
    )
    toxic_total, clean_total, vocab_size = totals_df.agg(
        F.sum("toxic"), F.sum("clean"), count("*")
    ).first()
    if not toxic_total or not clean_total:
        return {}
    stems_sql = ", ".join(
        f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)"
        for length in _STEM_LENGTHS
    )
    term_col = expr(f"explode(array(word, {stems_sql}))")
    by_term = totals_df.withColumn("term", term_col).dropna().groupBy("term")
    by_term = by_term.agg(*aliased_columns(toxic="sum(toxic)", clean="sum(clean)"))
    margin = f"toxic - {_MIN_ODDS_RATIO * toxic_total / clean_total}D * clean"
    candidates_df = by_term.filter(f"toxic > {_MAX_USES} AND {margin} >= 0")
    candidates_df = (
        candidates_df.orderBy(expr(margin).desc(), "term")
        .limit(max_terms)
        .select("term", "clean")
    )
    term_counts_df = (
        word_counts_df.filter("toxic = 1")
        .withColumn("term", term_col)
        .join(broadcast(candidates_df), "term")
    )
    term_counts_df = term_counts_df.groupBy("term", "clean", "example").agg(
        *aliased_columns(uses=f"least(sum(uses), {_MAX_USES})")
    )
    return _select_terms_greedily(
        term_counts_df.toArrow(),
        toxic_total / (toxic_total + clean_total),
        math.log(vocab_size),
    )


def _select_terms_greedily(
    term_counts: pa.Table, toxic_rate: float, min_llr: float
) -> dict[str, float]:
    """Greedily select terms by their marginal coverage of toxic documents.

    A benign word that happens to occur in a few already covered documents has no gain. Terms are ranked by their
    log-likelihood ratio (LLR) against the base rate, and selection stops once the best LLR is low enough for a word to
    reach by chance. Ties prefer whole words over stems, and longer stems over shorter ones.
    """
    terms, term_indices = np.unique(term_counts["term"].to_numpy(), return_inverse=True)
    examples, example_indices = np.unique(
        term_counts["example"].to_numpy(), return_inverse=True
    )
    counts = term_counts["uses"].to_numpy()
    clean_counts = np.zeros(len(terms))
    clean_counts[term_indices] = term_counts["clean"].to_numpy()
    toxic_counts = np.bincount(term_indices, counts)
    uncovered = np.full(len(examples), _ENOUGH_INSULTS)
    selected = {}
    specificity = [
        len(pattern) if pattern.endswith("*") else math.inf for pattern in terms
    ]
    while len(selected) < len(terms):
        coverage = np.minimum(counts, uncovered[example_indices])
        gain = np.bincount(term_indices, coverage)
        precision = (gain + toxic_rate) / (gain + clean_counts + 1)
        llr = gain * np.log(precision / toxic_rate) + clean_counts * np.log(
            (1 - precision) / (1 - toxic_rate)
        )
        llr[gain * (1 - toxic_rate) < _MIN_ODDS_RATIO * toxic_rate * clean_counts] = (
            -np.inf
        )
        llr[np.bincount(term_indices, coverage > 0) < _MIN_DOCUMENTS] = -np.inf
        best = np.lexsort([specificity, llr])[-1]
        if llr[best] < min_llr:
            break
        selected[terms[best]] = float(
            toxic_counts[best] / (toxic_counts[best] + clean_counts[best] + 1)
        )
        uncovered[example_indices[term_indices == best]] -= coverage[
            term_indices == best
        ]
        best_counts = np.bincount(
            example_indices, counts * (term_indices == best)
        ).astype(int)
        overlapping = np.array(
            [
                _term_matches(terms[best], other) or _term_matches(other, terms[best])
                for other in terms
            ]
        )
        counts = np.maximum(
            counts - best_counts[example_indices] * overlapping[term_indices], 0
        )
    return selected


def _term_matches(pattern: str, term: str) -> bool:
    return term.startswith(pattern[:-1]) if pattern.endswith("*") else term == pattern


def _fit_logistic_regression(
    observations: list[tuple[float, float, float]],
) -> tuple[float, float]:
    """Fit an intercept and positive slope on log(1 + evidence) by Newton's method, given rows like ``_PRIOR_COUNTS``."""
    evidence, toxic_counts, total_counts = np.array(observations, float).T
    features = np.stack([np.ones_like(evidence), np.log1p(evidence)], axis=1)
    coefficients = np.zeros(2)
    while True:
        probabilities = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (
            features.T * (total_counts * probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.solve(
            hessian, (toxic_counts - total_counts * probabilities) @ features
        )
        coefficients += step / max(1, np.abs(features @ step).max())
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), max(float(coefficients[1]), 0.1)
