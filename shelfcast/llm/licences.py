"""Licence detection by sentence matching, using only built-in Spark functions.

See German, Manabe and Inoue, "A sentence-matching method for automatic license identification of source code files"
(2010). Sentences with a legal keyword are normalised and mapped to the identifiers of known licence sentences.
The document's sequence of identifiers is then matched against ordered rules, each of which consumes what it matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.columns import (
    compute_once,
    let,
    string_array_literal,
    text_literal,
)

UNKNOWN = "unknown"


class LicenceRule(NamedTuple):
    """A matching rule: the licence's SPDX name, its kind, and its ordered sentence identifiers."""

    name: str
    kind: str
    sentences: str


_KEYWORDS = (
    r"(?i)licen[cs]|copyright|©|rights|redistribut|permission|warrant|liable|endorse|advertising|misrepresent"
    r"|domain|commons|unencumbered|later\s|gpl|\bcc[\s-]?(?:by|0)|under\W+(?:the\W+)?(?:mit|bsd|isc|apache|[em]pl)"
)
# A full stop after "v" is part of a version. A single line break is line wrapping, not a sentence boundary.
_SENTENCE_END = r"""[.!?](?<!\b[vV]\.)["')]*\s|\n[\s/*#;-]*?\n"""
# Applied to lower-cased sentences to strip comment markers and punctuation and reduce versions to bare numbers.
_NORMALISATION_RULES = (
    (r"\(c\)|©", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\d.]", " "),
    (r"(?:\bversion|\bv|(?<=gpl)v) *(?=\d)", " "),
    (r"licenc", "licens"),
    (r" +", " "),
)

_GRANT = (
    r"(?<!\bnot |\bnever |\bno longer |n t |\bnot be )"
    r"(?:\b(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|\b(?:subject to|governed by|covered by|spdx license identifier)|^license) "
    r"(?:.{0,80}? (?:or|and) )?(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_GNU_VERSION = r" (?:as published by the free software foundation )?(?:either )?"
_GNU_FAMILIES = (
    ("AGPL", "copyleft", "(?:gnu )?(?:affero general public license|agpl)", ["3.0"]),
    ("GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)", ["3.0", "2.0"]),
    (
        "LGPL",
        "weak-copyleft",
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
)
_CREATIVE_COMMONS_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*(?: works)?)",
}
_CREATIVE_COMMONS_KINDS = {
    "NC-ND": "non-commercial",
    "NC-SA": "non-commercial",
    "NC": "non-commercial",
    "ND": "no-derivatives",
    "SA": "copyleft",
    "": "permissive",
}
_OTHER_LICENCES = (
    ("MPL-2.0", "weak-copyleft", r"(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "weak-copyleft", r"(?:eclipse public license|epl) 2"),
    ("EPL-1.0", "weak-copyleft", r"(?:eclipse public license|epl) 1"),
    ("Apache-2.0", "permissive", r"apache (?:software )?(?:license )?2"),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    ("MIT", "permissive", r"mit(?! 0)"),
    ("ISC", "permissive", r"isc"),
    ("Zlib", "permissive", r"zlib"),
    (
        "CC0-1.0",
        "public-domain",
        r"(?:(?:creative commons )?cc ?0|creative commons zero)",
    ),
    ("Unlicense", "public-domain", r"unlicense"),
)


def _build_licence_patterns() -> list[tuple[str, str, str]]:
    """Return (SPDX name, kind, name regex) for each licence that a single sentence can grant by name."""
    licences = []
    for terms, kind in _CREATIVE_COMMONS_KINDS.items():
        name = f"CC-BY-{terms}".rstrip("-")
        pattern_parts = [
            "(?:cc|creative commons) (?:by|attribution)",
            *(_CREATIVE_COMMONS_TERMS[term] for term in name.split("-")[2:]),
        ]
        pattern = " ".join(pattern_parts)
        licences += [
            (f"{name}-{version}.0", kind, rf"{pattern} (?:license )?{version}\.0")
            for version in "432"
        ]
        licences.append(
            (
                name,
                kind,
                rf"{pattern}(?! (?:license )?[234]\.0| (?:{'|'.join(_CREATIVE_COMMONS_TERMS.values())})\b)",
            )
        )
    for family, kind, pattern, versions in _GNU_FAMILIES:
        version_patterns = {
            version: version.replace(".0", "(?:.0)?").replace(".", r"\.") + r"(?!\.)"
            for version in versions
        }
        licences += [
            (f"{family}-{version}", kind, pattern + _GNU_VERSION + version_pattern)
            for version, version_pattern in version_patterns.items()
        ]
        licences.append(
            (
                family,
                kind,
                rf"{pattern}(?!{_GNU_VERSION}(?:{'|'.join(version_patterns.values())})\b)",
            )
        )
    return [*licences, *_OTHER_LICENCES]


# Maps sentence identifiers to regexes over normalised text. The wording comes from the licence texts.
SENTENCE_PATTERNS = {
    **{name: rf"{_GRANT}{pattern}\b" for name, _, pattern in _build_licence_patterns()},
    "or-later": r"\d or later\b|\bany later version",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice (?:\w+ ){0,5}shall be included",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "unlicense-grant": r"this is free and unencumbered software",
    "public-domain": r"(?<!\bnot )\b(?:is in|placed in|released in|released into|dedicated to) the public domain",
    "rights-reserved": r"\ball rights reserved",
    "disclaimer": r"provided (?:by .{0,80} )?as is\b|without (?:any )?warrant|\bin no event (?:shall|will)",
    "pointer": r"(?:obtain|received) a copy of the|\bsee the .{0,40}license",
    "copyright": r"\bcopyright \d{4}",
}

# Rules consume sentences in order, so each rule must precede any rule that matches part of its sequence.
RULES = (
    *(
        LicenceRule(
            f"{family}-{version}-or-later", kind, f"{family}-{version} or-later"
        )
        for family, kind, _, versions in _GNU_FAMILIES
        for version in versions
    ),
    *(LicenceRule(name, kind, name) for name, kind, _ in _build_licence_patterns()),
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement disclaimer",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-endorsement disclaimer",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary disclaimer"
    ),
    LicenceRule("MIT", "permissive", "mit-grant mit-notice disclaimer"),
    LicenceRule("MIT-0", "permissive", "mit-grant disclaimer"),
    LicenceRule("ISC", "permissive", "isc-grant disclaimer"),
    LicenceRule("Zlib", "permissive", "zlib-grant zlib-origin"),
    LicenceRule("Unlicense", "public-domain", "unlicense-grant public-domain"),
    LicenceRule("Public-Domain", "public-domain", "public-domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)


def scan_licences(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
) -> DataFrame:
    """Detect licences in each document's full ``text`` and add or replace the following columns.

    - ``sentence_ids``: the identifiers of its legal sentences in order, with 'unknown' for unrecognised ones;
    - ``licences``: the distinct names of the matching rules, in rule order;
    - ``licence`` and ``licence_kind``: the first match. If no rule matches, the licence is null and the kind is 'none',
      or 'unknown' if the text has legal sentences.

    A rule's sentences must be consecutive among the legal sentences, so an inserted clause is not silently skipped.
    Null text is treated as empty. Rows are scanned independently, without a shuffle.
    """
    keywords = text_literal(_KEYWORDS)
    legal_sentences_sql = f"filter(split(text, {text_literal(_SENTENCE_END)}), sentence -> sentence RLIKE {keywords})"
    normalised_sql = f"transform({legal_sentences_sql}, sentence -> {_normalise_sentence('sentence')})"
    ids_sql = f"flatten(transform({normalised_sql}, sentence -> {_match_sentence_ids('sentence', sentence_patterns)}))"
    scanned_docs = compute_once(
        docs, _sentence_ids=f"if(text RLIKE {keywords}, {ids_sql}, array())"
    )
    scanned_docs = compute_once(
        scanned_docs,
        _rule_numbers=f"if(size(_sentence_ids) > 0, {_match_rules('_sentence_ids', rules)}, array())",
    )

    names = string_array_literal(rule.name for rule in rules)
    kinds = string_array_literal(rule.kind for rule in rules)
    output_columns = {
        "sentence_ids": "_sentence_ids",
        "licences": f"array_distinct(transform(_rule_numbers, number -> {names}[number]))",
        "licence": f"{names}[get(_rule_numbers, 0)]",
        "licence_kind": f"nvl({kinds}[get(_rule_numbers, 0)], if(size(_sentence_ids) > 0, '{UNKNOWN}', 'none'))",
    }
    return scanned_docs.withColumns(
        {name: expr(sql) for name, sql in output_columns.items()}
    ).drop("_sentence_ids", "_rule_numbers")


def _normalise_sentence(sentence: str) -> str:
    sentence = f"lower({sentence})"
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = f"regexp_replace({sentence}, {text_literal(pattern)}, {text_literal(replacement)})"
    return f"trim({sentence})"


def _match_sentence_ids(sentence: str, sentence_patterns: Mapping[str, str]) -> str:
    """Build SQL for the identifiers of all patterns that match ``sentence``, ordered by position.

    Multiple matches are allowed because headers often concatenate sentences without a full stop.
    """
    positions_sql = ", ".join(
        f"regexp_instr({sentence}, {text_literal(pattern)})"
        for pattern in sentence_patterns.values()
    )
    entries_sql = f"zip_with(array({positions_sql}), {string_array_literal(sentence_patterns)}, (place, id) -> struct(place AS place, id AS id))"
    matched_ids_sql = f"sort_array(filter({entries_sql}, entry -> entry.place > 0)).id"
    return let(
        "found", matched_ids_sql, f"if(size(found) > 0, found, array('{UNKNOWN}'))"
    )


def _match_rules(sentence_ids: str, rules: Sequence[LicenceRule]) -> str:
    """Build SQL for the indices of the matching rules.

    Identifiers are encoded as <id>, and each rule replaces the sequence it matches with [index].
    """
    patterns = string_array_literal(
        "".join(f"<{name}>" for name in rule.sentences.split()) for rule in rules
    )
    rewritten_sql = f"""
        aggregate(sequence(0, {len(rules) - 1}), '<' || array_join({sentence_ids}, '><') || '>',
            (rest, number) -> replace(rest, {patterns}[number], '[' || number || ']'))
    """
    return f"sort_array(array_distinct(cast(regexp_extract_all({rewritten_sql}, '([0-9]+)]') AS array<int>)))"
