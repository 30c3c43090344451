"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. **Prefilter.** Similar sets share some of their smallest hashes. Counting those rules out most
   documents as having no match, and identical sets are deduplicated.
2. **Order.** The remaining shingles are sorted by ascending frequency. Shingles that occur in exactly the
   same sets are merged into one weighted element, so two long texts that differ by one word have two
   elements each. Equal-sized sets that differ only in shingles unique to them, such as pages generated
   from a template, are collapsed into one representative.
3. **Partition.** The first element shared by two similar sets (the pivot) is in the prefix of both. Each
   pivot is assigned to the cell of the first set that has it, so near-duplicates land in a few cells
   regardless of how many pivots they have. Oversized cells are split into tiles of bounded size.
4. **Join.** Each tile indexes its sets in a prefix tree and traverses it. It emits link counts and a
   spanning forest instead of the matching pairs, and the forests are merged into connected components.

No step samples or truncates, so no link is missed. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    reverse,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from ferryline.llm.expressions import broadcast_if_small, prefix_scan, unpack_row
from ferryline.llm.prefix_tree import PrefixTree
from ferryline.llm.text_functions import map_text
from ferryline.operators.columns import with_computed_column
from ferryline.operators.components import connected_components
from ferryline.operators.joins import skew_aware_join
from ferryline.storage.folders import materialize

# The prefilter extends each prefix by this percentage of the set, so it can require more than one shared hash.
PREFILTER_MARGIN = 8

# Approximate limit on the total number of set elements on each side of a tile. Every set counts as at
# least MIN_SET_LOAD elements, which also bounds the number of pairs per tile.
TILE_ELEMENTS = 200_000
MIN_SET_LOAD = 400

_SUMMARY_TYPE = pa.struct(
    {"size": pa.int64(), "digest": pa.binary(), "least": pa.list_(pa.int64())}
)


def jaccard_join(
    documents: DataFrame,
    threshold_pct: int = 80,
    shingle_size: int = 5,
    key: str = "doc_id",
    text: str = "text",
    tile_elements: int = TILE_ELEMENTS,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold_pct`` percent.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_size`` words,
    or the whole text if it is shorter. Each input row produces one row with ``key``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``n_links`` (the number of other
    documents it is directly linked to).

    Text that is null or has no words has no shingles or links. Rows with a null id are excluded from
    matching and have no component. Rows that share an id are treated as one document with the links of
    all their texts, and duplicate rows add no links. Empty input produces empty output. Other columns
    are ignored.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    texts = documents.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    summary = map_text(
        "text",
        lambda doc_text: _summarise_shingles(doc_text, shingle_size, threshold_pct),
        _SUMMARY_TYPE,
    )
    summaries = materialize(
        texts.select("id", summary.alias("summary")).select("id", "summary.*")
    )

    candidates = _materialize_and_release_shuffle(
        _prefilter_candidates(
            summaries.filter("id IS NOT NULL AND size > 0"), threshold_pct
        )
    )
    distinct_sets = materialize(
        candidates.groupBy("digest").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    sets = _materialize_and_release_shuffle(
        _order_elements_by_frequency(texts, distinct_sets, shingle_size, threshold_pct)
    )
    templates = materialize(_group_by_template(sets, threshold_pct))
    tiles = _assign_tiles(
        sets.select("number", "elements", "onward").join(templates, "number"),
        threshold_pct,
        tile_elements,
    )
    tile_results = tiles.groupBy("cell", "tree", "batch").applyInArrow(
        lambda tile: _join_tile(tile, threshold_pct),
        "template long, id long, root long, links long",
    )
    components = _assign_components(
        candidates,
        distinct_sets.join(sets.select("digest", "template"), "digest", "left"),
        templates,
        tile_results,
    )
    return skew_aware_join(summaries.select("id", "size"), components, ["id"]).select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        coalesce("root", "id").alias("component_id"),
        coalesce("links", lit(0)).alias("n_links"),
    )


def deduplicate_by_component(
    documents: DataFrame, components: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep one row with the minimum id for each component returned by :func:`jaccard_join`.

    All columns and all rows with a null id are preserved. Ties between rows that share an id are broken
    deterministically. Only ids with rows to drop are joined to the documents.
    """
    id_stats = (
        components.filter(col(key).isNotNull())
        .groupBy(col(key).alias("id"))
        .agg(
            count("*").alias("rows"),
            every(col(key) == col("component_id")).alias("first"),
        )
    )
    affected_ids = materialize(
        id_stats.filter("rows > 1 OR NOT first").select("id", "first")
    )
    packed_df = documents.select(col(key).alias("id"), struct("*").alias("row"))
    deduplicated_df = packed_df.join(
        broadcast_if_small(affected_ids), "id", "left_anti"
    )
    duplicate_root_ids = affected_ids.filter("first")
    if not duplicate_root_ids.isEmpty():
        tied_df = packed_df.join(
            broadcast_if_small(duplicate_root_ids), "id", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            tied_df.groupBy("id").agg(min_by("row", to_json("row")).alias("row"))
        )
    return unpack_row(deduplicated_df, [])


def _materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and let Spark delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = conf.get(conf_key)
    conf.set(conf_key, "true")
    try:
        return materialize(df)
    finally:
        conf.set(conf_key, previous_value)


def _shingle_hashes(text: str, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes. Using bytes makes lowercasing and splitting ASCII-only."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.encode().lower().split()), np.uint64
    )
    num_shingles = max(1, len(word_hashes) - shingle_size + 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_size, len(word_hashes))):
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(
            0x9E3779B97F4A7C15
        ) + word_hashes[offset : offset + num_shingles]
    hashes = np.sort(hashes.view(np.int64))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def _summarise_shingles(text: str, shingle_size: int, threshold_pct: int) -> dict:
    """Return the shingle set's size, digest and sorted hash prefix, which any match at ``threshold_pct`` must overlap."""
    hashes = _shingle_hashes(text, shingle_size)
    prefix_length = (
        len(hashes)
        - _min_overlap(len(hashes), threshold_pct)
        + _min_overlap(len(hashes), PREFILTER_MARGIN)
    )
    return {
        "size": len(hashes),
        "digest": xxhash.xxh3_128_digest(hashes),
        "least": hashes[:prefix_length].copy(),
    }


def _min_overlap(size: int, percent: int) -> int:
    return (size * percent + 99) // 100


def _prefilter_candidates(summaries: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``id`` and ``digest`` of each set that may have a match.

    Counting the hashes unique to one document avoids a join on hashes, so frequent hashes cause no skew.
    """
    unshared_hashes = (
        summaries.select("id", explode("least").alias("hash"))
        .groupBy("hash")
        .agg(F.min("id").alias("id"), F.max("id").alias("last"))
        .filter("id = last")
        .selectExpr("id", "-1L AS spare", "NULL AS needed")
    )
    min_match_size = f"((size * {threshold_pct} + 99) div 100)"
    prefix_counts = summaries.selectExpr(
        "id",
        "bigint(size(least)) AS spare",
        f"({min_match_size} * {PREFILTER_MARGIN} + 99) div 100 AS needed",
    )
    filter_results = (
        prefix_counts.unionByName(unshared_hashes)
        .groupBy("id")
        .agg(expr("sum(spare) >= min(needed) AS passed"))
    )
    return (
        summaries.select("id", "digest")
        .distinct()
        .join(filter_results.filter("passed"), "id", "left_semi")
    )


def _order_elements_by_frequency(
    texts: DataFrame, distinct_sets: DataFrame, shingle_size: int, threshold_pct: int
) -> DataFrame:
    """Return each distinct set's shared ``elements``, rarest first, dropping sets that share too little to match."""
    summary = map_text(
        "text",
        lambda doc_text: _summarise_shingles(doc_text, shingle_size, 0),
        _SUMMARY_TYPE,
    )
    # ``number`` is a compact surrogate key for the shuffles. Materializing it keeps it stable.
    sets = materialize(
        with_computed_column(
            texts.join(broadcast_if_small(distinct_sets), "id"), "summary", summary
        )
        .filter("digest = summary.digest")
        .select(
            "id",
            "digest",
            "copies",
            "summary.size",
            col("summary.least").alias("hashes"),
        )
        .withColumn("number", monotonically_increasing_id())
    )
    # Duplicate input rows each get a surrogate key, so keep only the smallest.
    set_metadata = sets.groupBy("id", "digest", "copies", "size").agg(
        F.min("number").alias("number")
    )
    postings = sets.select("number", explode("hashes").alias("hash"))
    shared_hashes = _materialize_and_release_shuffle(
        postings.groupBy("hash")
        .agg(
            count("*").alias("frequency"), bit_xor(xxhash64("number")).alias("holders")
        )
        .filter("frequency > 1")
    )
    # A derived join key gives each side its own shuffle, so Spark can split partitions skewed by a frequent shingle.
    join_key = bitwise_not("hash").alias("code")
    elements = (
        postings.select("number", join_key)
        .join(shared_hashes.select(join_key, "frequency", "holders"), "code")
        # A set's shingles are spread across tasks, so partial aggregation before this shuffle would save nothing.
        .repartition("number")
        .groupBy("number", "frequency", "holders")
        .agg(count("*").alias("weight"))
        .groupBy("number")
        .agg(
            sort_array(collect_list(struct("frequency", "holders", "weight"))).alias(
                "elements"
            )
        )
    )
    suffix_weights = reverse(prefix_scan(reverse("elements.weight"), operator.add))
    ordered_sets = elements.join(set_metadata, "number").withColumn(
        "onward", suffix_weights
    )
    return ordered_sets.filter(f"100 * onward[0] >= {threshold_pct} * size").withColumn(
        "template", xxhash64("size", "elements")
    )


def _group_by_template(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Pick one representative per ``template``, whose sets all have the same matches.

    ``mutual`` indicates whether the template's sets also match each other.
    """
    return sets.groupBy("template", "size").agg(
        F.min("number").alias("number"),
        F.min("id").alias("id"),
        F.sum("copies").alias("copies"),
        expr(
            f"every({100 + threshold_pct} * onward[0] >= {2 * threshold_pct} * size) AS mutual"
        ),
    )


def _assign_tiles(sets: DataFrame, threshold_pct: int, tile_elements: int) -> DataFrame:
    """Replicate each set to every tile that needs it, flagged as ``stored`` (build side), ``probing``, or both.

    ``onward`` is the suffix weight at an element, which bounds the overlap of sets whose first shared
    element it is. The smaller set of a pair is the build side: it needs more overlap relative to its
    size, so it has fewer pivots.
    """
    pivots = (
        sets.withColumn("load", greatest(F.size("elements"), lit(MIN_SET_LOAD)))
        .selectExpr(
            "number", "size", "load", "inline(arrays_zip(elements.holders, onward))"
        )
        .filter(f"100 * onward >= {threshold_pct} * size")
        .selectExpr(
            "number",
            "load",
            "holders",
            f"{100 + threshold_pct} * onward >= {2 * threshold_pct} * size AS storable",
        )
    )
    pivot_cells = pivots.groupBy("holders").agg(
        expr("IF(any(storable) AND count(*) > 1, min(number), NULL) AS cell")
    )
    cell_assignments = materialize(
        skew_aware_join(pivots, pivot_cells.dropna(), ["holders"], "inner")
        .groupBy("number", "load", "cell")
        .agg(
            bool_or("storable").alias("storable"),
            collect_list("holders").alias("pivots"),
        )
    )
    cell_dimensions = cell_assignments.groupBy("cell").agg(
        expr(f"ceil(sum(IF(storable, load, 0)) / {tile_elements}) AS trees"),
        expr(f"ceil(sum(load) / {tile_elements}) AS batches"),
    )
    probe_tiles = (
        "transform(sequence(0, trees - 1), t -> struct(t AS tree, own_batch AS batch))"
    )
    build_tiles = (
        "transform(sequence(0, batches - 1), b -> struct(own_tree AS tree, b AS batch))"
    )
    return (
        skew_aware_join(cell_assignments, cell_dimensions, ["cell"], "inner")
        .join(sets.drop("onward"), "number")
        .selectExpr(
            "*",
            "pmod(template, trees) AS own_tree",
            "pmod(template, batches) AS own_batch",
        )
        .selectExpr(
            "*",
            f"inline(IF(storable, array_union({probe_tiles}, {build_tiles}), {probe_tiles}))",
        )
        .withColumns(
            {
                "stored": expr("storable AND tree = own_tree"),
                "probing": expr("batch = own_batch"),
            }
        )
        .drop("number", "load", "storable", "trees", "batches", "own_tree", "own_batch")
    )


def _join_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return the link count and minimum connected id of each set that has links in this tile.

    A pair is matched only in the cell of its first shared element, with the smaller set on the build
    side, so it is counted in exactly one tile.
    """
    tile = tile.sort_by([("size", "ascending"), ("template", "ascending")])
    ids, copies, sizes, is_build, is_probe = (
        tile[name].to_numpy() for name in ("id", "copies", "size", "stored", "probing")
    )
    element_lists = tile["elements"].combine_chunks()
    frequencies, element_ids, weights = (
        field.to_numpy() for field in element_lists.flatten().flatten()
    )
    unique_element_ids, first_indices, inverse_indices = np.unique(
        element_ids, return_index=True, return_inverse=True
    )
    order = np.lexsort((unique_element_ids, frequencies[first_indices]))
    sets = np.split(
        np.argsort(order)[inverse_indices],
        np.cumsum(element_lists.value_lengths().to_numpy())[:-1],
    )
    is_pivot = np.isin(
        unique_element_ids[order], tile["pivots"].combine_chunks().flatten().to_numpy()
    )

    tree = PrefixTree(
        sets, sizes, weights[first_indices][order], np.flatnonzero(is_build)
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for probe_index, match_indices in tree.matches(
        np.flatnonzero(is_probe), threshold_pct, is_pivot
    ):
        match_indices = match_indices[match_indices > probe_index]
        link_counts[probe_index] += copies[match_indices].sum()
        link_counts[match_indices] += copies[probe_index]
        if (roots[match_indices] != roots[probe_index]).any():
            roots_to_merge = np.append(roots[match_indices], roots[probe_index])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table(
        {"template": tile["template"], "id": ids, "root": roots, "links": link_counts}
    ).filter(link_counts > 0)


def _assign_components(
    candidates: DataFrame,
    distinct_sets: DataFrame,
    templates: DataFrame,
    tile_results: DataFrame,
) -> DataFrame:
    """Return the component ``root`` and number of ``links`` for each id that passed the prefilter."""
    forest = materialize(tile_results)
    external_links = forest.groupBy("template").agg(F.sum("links").alias("outward"))
    template_stats = templates.selectExpr(
        "template", "id AS first", "copies AS alike", "mutual"
    )
    links_by_digest = skew_aware_join(
        distinct_sets,
        template_stats.join(external_links, "template", "left"),
        ["template"],
    ).selectExpr(
        "digest",
        "IF(mutual OR outward > 0, first, id) AS root",
        "coalesce(outward, 0) + IF(mutual, alike, copies) - 1 AS links",
    )
    candidate_links = materialize(
        skew_aware_join(candidates, links_by_digest, ["digest"]).drop("digest")
    )
    edges = candidate_links.unionByName(forest.drop("template")).selectExpr(
        "id AS one", "root AS other"
    )
    roots = connected_components(edges).withColumnRenamed("node", "id")
    return (
        candidate_links.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(roots, "id", "left")
    )
