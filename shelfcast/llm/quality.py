"""Text quality scoring using weak supervision, without labels. Documents are processed only by built-in Spark functions.

Simple labeling rules vote a document good or bad, or abstain. Expectation-maximisation (EM) estimates each rule's
accuracy from the agreement between rules across the whole corpus (Dawid and Skene, 1979; Ratner et al., "Data
Programming", 2016). A document's votes then give the probability that it is good. Only the two base rules act as hard
filters: too few words, and mostly repeated words.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.functions.columns import compute_once, let, aliased_columns, text_literal
from shelfcast.llm.identity import ROW_KEY, with_row_key
from shelfcast.runtime import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was with as on be by this are from at
    le la les de des du et un une en que qui est pour dans par sur au
    der die das und den dem von zu mit ist nicht ein eine auf für im sich
    el los las y del se por con no una para es su al
""".split()

# Prior on each rule's accuracy, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates on a document's quality metrics. The rule abstains if neither is true."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    LabelingRule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"
    ),
    LabelingRule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters > 0.92 * word_chars",
    ),
    LabelingRule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.9 * n_words",
    ),
    LabelingRule(
        "function_words",
        bad="n_function_words < 0.02 * n_words",
        good="n_function_words > 0.15 * n_words",
    ),
    LabelingRule(
        "sentence_ends",
        bad="n_ended_lines < 0.5 * n_lines",
        good="n_ended_lines > 0.9 * n_lines",
    ),
    LabelingRule(
        "word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"
    ),
    LabelingRule("capitals", bad="n_capitals > 0.4 * n_letters"),
    LabelingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabelingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """Weak supervision model holding the prior probability of a good document and each rule's accuracy."""

    good_share: float
    accuracies: Mapping[LabelingRule, float]

    @classmethod
    def fit(
        cls, metrics_df: DataFrame, rules: Sequence[LabelingRule] = RULES
    ) -> LabelModel:
        """Fit the model on all documents that pass the base rules.

        Documents with the same votes are interchangeable, so Spark aggregates them into counts per vote pattern (at
        most ``3 ** len(rules)`` rows). EM then runs on those counts on the driver until it converges.
        """
        votes_df = metrics_df.filter("NOT base_failed").select(
            *aliased_columns({rule.name: rule.vote for rule in rules})
        )
        pattern_counts = sorted(
            (tuple(row[:-1]), row[-1])
            for row in votes_df.groupBy(*votes_df.columns).count().collect()
        )
        model = cls(0.5, dict.fromkeys(rules, _PRIOR_ACCURACY))
        while True:
            previous, model = model, model._improved(pattern_counts)
            deltas = [
                model.accuracies[rule] - previous.accuracies[rule] for rule in rules
            ]
            if (
                max(map(abs, [*deltas, model.good_share - previous.good_share]))
                < _TOLERANCE
            ):
                return model

    def judge(
        self, metrics_df: DataFrame, min_probability: float = MIN_PROBABILITY
    ) -> DataFrame:
        """Add ``quality``, the posterior probability that the document is good, and the ``kept`` flag."""
        terms = [
            f"{_log_odds(accuracy)!r}D * ({rule.vote})"
            for rule, accuracy in self.accuracies.items()
        ]
        log_odds = " + ".join([f"{_log_odds(self.good_share)!r}D", *terms])
        scored_df = metrics_df.withColumn(
            "quality", expr(f"1 / (1 + exp(-({log_odds})))")
        )
        return scored_df.withColumn(
            "kept", ~col("base_failed") & (col("quality") >= min_probability)
        )

    def _improved(
        self, pattern_counts: Sequence[tuple[tuple[int, ...], int]]
    ) -> LabelModel:
        """Run one EM iteration and return the updated model. Rule accuracies are clamped to at least 0.5."""
        weights = list(map(_log_odds, self.accuracies.values()))
        correct_votes = [_PRIOR_ACCURACY * _PRIOR_VOTES] * len(weights)
        total_votes = [_PRIOR_VOTES] * len(weights)
        good_docs, total_docs = 1.0, 2
        for votes, count in pattern_counts:
            log_odds = _log_odds(self.good_share) + sum(
                vote * weight for vote, weight in zip(votes, weights)
            )
            probability = 1 / (1 + math.exp(-log_odds))
            good_docs = good_docs + count * probability
            total_docs = total_docs + count
            for rule_idx, vote in enumerate(votes):
                if vote:
                    correct_votes[rule_idx] += count * (
                        probability if vote > 0 else 1 - probability
                    )
                    total_votes[rule_idx] += count
        accuracies = (
            max(0.5, correct / total)
            for correct, total in zip(correct_votes, total_votes)
        )
        return LabelModel(
            good_docs / total_docs, dict(zip(self.accuracies, accuracies))
        )


def assess_quality(docs: DataFrame, rules: Sequence[LabelingRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``quality`` and ``kept``. Other input columns are ignored."""
    return _score_documents(docs, rules).drop(*ROW_KEY)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with their columns unchanged."""
    return (
        with_row_key(docs)
        .join(_score_documents(docs, rules).filter("kept"), ROW_KEY, "semi")
        .select("row.*")
    )


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``ROW_KEY``, metrics for its full ``text``, and whether it fails a base rule.

    Words are delimited by ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a trigram that occurs more than once. A null text has
    no words, so it fails. Rows are processed independently, and duplicate rows are retained.
    """
    keyed_df = with_row_key(docs).selectExpr(
        "row.doc_id", *ROW_KEY, "nvl(row.text, '') AS text"
    )
    word_char = r"[^\x20\x09-\x0D]"
    split_exprs = {
        "words": f"regexp_extract_all(text, {text_literal(word_char + '+')}, 0)",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE {text_literal(word_char)})",
    }
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": _count_characters("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_count_repeated_words()})",
        "n_lines": "size(lines)",
        "n_ended_lines": _count_matches(
            "lines", "right(item, 4)", r"""[.!?…。]["'”’»)]?\s*$"""
        ),
        "n_letters": _count_characters(r"\p{L}\p{M}"),
        "n_capitals": _count_characters(r"\p{Lu}"),
        "n_plain_words": _count_matches(
            "words", "item", r"""^[("“«¿¡]?[\p{L}\p{M}'’-]++["”»)]?[.,;:!?]?["”»)]?$"""
        ),
        "n_function_words": f"size(filter(words, word -> word IN ({', '.join(map(text_literal, FUNCTION_WORDS))})))",
    }
    metrics_df = compute_once(
        compute_once(keyed_df, **split_exprs),
        **{name: f"bigint({sql})" for name, sql in metric_exprs.items()},
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics_df.select(
        "doc_id", *ROW_KEY, *metric_exprs, *aliased_columns(base_failed=failed_expr)
    )


def _score_documents(docs: DataFrame, rules: Sequence[LabelingRule]) -> DataFrame:
    metrics_df = stage(compute_quality_metrics(docs))
    return LabelModel.fit(metrics_df, rules).judge(metrics_df)


def _count_repeated_words() -> str:
    """Build SQL that counts the words covered by repeated trigrams. Sorting makes duplicate trigrams adjacent."""
    trigram = "struct(concat_ws(' ', words[at], words[at + 1], words[at + 2]) AS text, at AS first)"
    sorted_trigrams = (
        f"sort_array(transform(sequence(0, size(words) - 3), at -> {trigram}))"
    )
    duplicates = "filter(windows, (one, k) -> one.text = get(windows, k - 1).text OR one.text = get(windows, k + 1).text)"
    word_positions = f"flatten(transform({duplicates}, one -> array(one.first, one.first + 1, one.first + 2)))"
    return let("windows", sorted_trigrams, f"size(array_distinct({word_positions}))")


def _count_characters(character_class: str) -> str:
    return f"length(regexp_replace(text, {text_literal(f'[^{character_class}]+')}, ''))"


def _count_matches(array_expr: str, item_expr: str, pattern: str) -> str:
    return (
        f"size(filter({array_expr}, item -> {item_expr} RLIKE {text_literal(pattern)}))"
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
