"""Corpus-wide removal of exact and near-duplicate lines.

Each distinct line gets a MinHash signature over its character shingles. Lines that match in an LSH band are candidate
pairs. A pair becomes an edge if the Jaccard similarity of the full shingle sets meets the threshold, and a distributed
union-find computes the connected components. Only the first line occurrence in each component is kept.

By default only built-in Spark functions are used. ``ArrowLineSimilarity`` moves the per-shingle work to Python workers.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    struct,
)

from shelfcast.functions.columns import compute_once, let, aliased_columns, text_literal
from shelfcast.llm.buckets import (
    Step,
    find_connected_components,
    should_compare_in_tile,
)
from shelfcast.llm.identity import ROW_KEY, with_row_key, with_duplicate_index
from shelfcast.llm.line_likeness import LineSimilarity
from shelfcast.runtime import configured, stage, staging

# Identifies a line's position in the corpus. The minimum key is the first occurrence.
_OCCURRENCE_KEY = [*ROW_KEY, "place"]
_SPARK_CONF = {
    # Use a shuffled hash join when every build-side partition is within this size, to avoid sorting the larger side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Hashes are nearly unique, so they would only fill up the first-level aggregation map and Parquet's dictionaries.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "parquet.enable.dictionary": "false",
}


def deduplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original line count ``n_lines``, and ``n_removed``.

    Lines are split on line feeds and compared without normalisation. Blank lines are neither counted nor removed, and
    null text stays null. The first occurrence is determined by ``doc_id`` (nulls last), then by position in the text.
    Duplicate rows after the first have all their lines removed. Other columns are ignored.
    """
    return _deduplicate_lines(docs, similarity).select(
        "row.doc_id", "row.text", "n_lines", "n_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate ``text`` like ``deduplicate_lines``, keeping other columns and dropping rows that lose every line."""
    return (
        _deduplicate_lines(docs, similarity)
        .filter("n_removed < n_lines OR n_lines = 0")
        .select("row.*")
    )


def _deduplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    texts = with_row_key(docs).select(*ROW_KEY, "row.text")
    with configured(docs.sparkSession, _SPARK_CONF), staging(
        docs.sparkSession
    ) as materialise:
        nodes = _build_signature_nodes(
            _get_distinct_lines(texts), similarity, materialise
        )
        occurrences = nodes.select("node", *_OCCURRENCE_KEY)
        roots = find_connected_components(
            nodes.drop(*_OCCURRENCE_KEY),
            fetch=lambda requested_nodes: similarity.prepared(
                _fetch_lines(texts, occurrences.join(requested_nodes, "node")),
                materialise,
            ),
            screen=_filter_candidates,
            verify=similarity.links,
            keep=materialise,
        )
        retained_positions = stage(_get_retained_positions(occurrences, roots))

    keyed_docs = with_duplicate_index(
        with_row_key(docs).join(retained_positions, ROW_KEY, "left")
    )
    keyed_docs = compute_once(
        keyed_docs,
        lines=r"split(row.text, '\n')",
        kept="if(repeat = 0, nvl(places, array()), array())",
    )
    blank_positions_sql = f"array_compact(transform(lines, (line, place) -> if({_is_not_blank('line')}, NULL, place)))"
    deduplicated_text = expr(
        r"array_join(transform(sort_array(concat(kept, blanks)), place -> lines[place]), '\n')"
    )
    n_lines_sql = "bigint(nvl(array_size(lines) - array_size(blanks), 0))"
    counts = aliased_columns(
        n_lines=n_lines_sql, n_removed=f"{n_lines_sql} - size(kept)"
    )
    return compute_once(keyed_docs, blanks=blank_positions_sql).select(
        col("row").withField("text", deduplicated_text).alias("row"), *counts
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence of each distinct non-blank ``line``.

    A checksum guards against hash collisions, which are expected at a trillion lines. Both the hash and the checksum
    are kept as columns, so that grouping by line again needs no shuffle.
    """
    # Compute the key eagerly. Codegen would otherwise defer hashing until the key is used and rehash the text per line.
    texts = compute_once(texts, key=f"struct({', '.join(ROW_KEY)})")
    lines = texts.selectExpr(
        "key.*", r"posexplode_outer(split(text, '\n')) AS (place, line)"
    ).filter(_is_not_blank("line"))
    grouped_lines = lines.groupBy(
        *aliased_columns(line_hash="xxhash64(line)", line_checksum="crc32(line)")
    )
    first_occurrences = grouped_lines.agg(
        F.min(struct(*_OCCURRENCE_KEY, "line")).alias("first")
    )
    return first_occurrences.select("line_hash", "line_checksum", "first.*")


def _build_signature_nodes(
    lines: DataFrame, similarity: LineSimilarity, materialise: Step
) -> DataFrame:
    """Assign each line a ``node`` id and compute its signature.

    Signatures are staged as one column per band, which Parquet reads and writes faster than an array column.
    """
    band_columns = {
        f"band_{band}": f"buckets[{band}]" for band in range(similarity.bands)
    }
    node_id = monotonically_increasing_id().alias("node")
    nodes = materialise(
        similarity.signatures(lines).select(
            node_id, *_OCCURRENCE_KEY, "weight", *aliased_columns(band_columns)
        )
    )
    return nodes.withColumn("buckets", array(*band_columns)).drop(*band_columns)


def _fetch_lines(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Look up the ``line`` for each ``node``, splitting only the texts that contain a requested line."""
    requested_positions = occurrences.groupBy(*ROW_KEY).agg(
        *aliased_columns(wanted="collect_list(struct(node, place))")
    )
    selected_lines_sql = let(
        "lines",
        r"split(text, '\n')",
        "transform(wanted, one -> struct(one.node, lines[one.place]))",
    )
    return (
        texts.join(requested_positions, ROW_KEY)
        .selectExpr(f"inline({selected_lines_sql}) AS (node, line)")
        .dropDuplicates(["node"])
    )


def _filter_candidates(tiles: DataFrame) -> DataFrame:
    is_candidate_pair = (
        f"one.component != other.component AND {should_compare_in_tile('one', 'other')}"
    )
    candidates_sql = (
        f"filter(members, one -> exists(members, other -> {is_candidate_pair}))"
    )
    return tiles.selectExpr("tile", f"explode({candidates_sql}) AS member")


def _get_retained_positions(occurrences: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the positions (``places``) to keep per row key: lines with no edges and the first of each component."""
    node_roots = roots.selectExpr(
        "explode(array(node, root)) AS node", "root"
    ).distinct()
    # Filter nulls explicitly. Spark would infer this filter for only one use of the join, preventing shuffle reuse.
    joined = occurrences.filter("node IS NOT NULL").join(node_roots, "node", "left")
    first_occurrences = (
        joined.filter("root IS NOT NULL")
        .groupBy("root")
        .agg(F.min(struct(*_OCCURRENCE_KEY)).alias("first"))
    )
    retained = (
        joined.filter("root IS NULL")
        .select(*_OCCURRENCE_KEY)
        .union(first_occurrences.select("first.*"))
    )
    return retained.groupBy(*ROW_KEY).agg(collect_list("place").alias("places"))


def _is_not_blank(line: str) -> str:
    return f"trim(LEADING {text_literal(string.whitespace)} FROM {line}) != ''"
