"""Document fingerprints as Merkle trees, using only built-in Spark functions.

The leaves are newline-separated paragraphs. A section ends at a blank paragraph or at one whose hash falls in the
lowest eighth of the hash range, so boundaries are content-defined and an insertion affects only its own section.
The root hashes the sections. Equal roots imply equal texts, and following the differing branches locates the edits.

Each leaf also stores short hashes of its sentences. Without them, changing one word would hide all overlap between two
versions of a long paragraph. Sentences over 256 characters are split into content-defined chunks, using a hash of the
next eight bytes, so chunks realign after an insertion. The root does not depend on sentence or chunk hashes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiltyard.llm.corpus import document_id, row_struct

_SECTION_BOUNDARY_THRESHOLD = "2"
# Sentence-ending punctuation. With five non-Latin-1 characters instead of one, Java regex matching is ten times slower.
_SENTENCE_TERMINATORS = ".!?。"
_SENTENCE_PATTERN = (
    f"[^{_SENTENCE_TERMINATORS}]+[{_SENTENCE_TERMINATORS}]*|[{_SENTENCE_TERMINATORS}]+"
)
_MAX_CHUNK_BYTES = 256
_AVG_BOUNDARY_DISTANCE = 64
_MIN_BOUNDARY_DISTANCE = 16
_SUMS_SCHEMA = "struct<hash: long, balance: long, unshared: long, total: long>"


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree as a struct of ``root`` and ``sections``.

    Each section has a ``hash``, its ``paragraphs`` and the index of its ``first`` paragraph. Each paragraph and each of
    its ``sentences`` has a ``hash`` and ``n_chars``. Null text is treated as empty and yields one empty paragraph.
    Runs in time linear in the text length.
    """
    paragraphs = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    return _bind_once(
        _bind_once(F.transform(paragraphs, _build_paragraph_node), _build_sections),
        lambda sections: F.struct(
            _parent_hash("R", sections).alias("root"), sections.alias("sections")
        ),
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of two trees' total weight in shared nodes, from 0 to 1. Only identical texts score 1.

    Sentences are weighted by length and all other nodes have weight 1. Repeated nodes count once per occurrence.
    """

    def accumulate_node(acc: Column, node: Column) -> Column:
        """Add a node's signed weight (left positive, right negative), so shared nodes cancel within each hash."""
        prev_balance = F.when(node["hash"] == acc["hash"], acc["balance"]).otherwise(0)
        balance = prev_balance + node["weight"]
        unshared = acc["unshared"] + F.abs(balance) - F.abs(prev_balance)
        total = acc["total"] + F.abs(node["weight"])
        return F.struct(node["hash"], balance, unshared, total).cast(_SUMS_SCHEMA)

    nodes = F.sort_array(F.concat(_weighted_nodes(left, 1), _weighted_nodes(right, -1)))
    initial_value = F.expr("(0, 0, 0, 0)").cast(_SUMS_SCHEMA)
    return F.aggregate(
        nodes,
        initial_value,
        accumulate_node,
        lambda acc: 1 - acc["unshared"] / acc["total"],
    )


def compute_fingerprints(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``root`` and ``sections`` for every row, including duplicates, null ids and null texts."""
    return documents.select(
        document_id(), F.inline(F.array(build_merkle_tree(F.col("text"))))
    )


def compare_texts(documents: DataFrame, other_columns: Sequence[str]) -> DataFrame:
    """Add the ``fingerprint`` of ``text``, plus ``<name>_fingerprint`` and ``near_<name>`` for each other text column.

    Rows are processed independently and null texts are treated as empty. Existing columns with those names are
    replaced; all others are preserved.
    """
    trees = F.array(
        *(build_merkle_tree(F.col(name)) for name in ("text", *other_columns))
    )
    trees_df = documents.select(row_struct(), trees.alias("trees"))
    text_tree = trees_df["trees"][0]
    new_columns = {"fingerprint": text_tree["root"]}
    for index, name in enumerate(other_columns, 1):
        new_columns[f"{name}_fingerprint"] = trees_df["trees"][index]["root"]
        new_columns[f"near_{name}"] = tree_similarity(
            text_tree, trees_df["trees"][index]
        )
    passthrough_columns = {
        name: trees_df["row"][name]
        for name in documents.columns
        if name.lower() not in new_columns
    }
    return trees_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_columns | new_columns).items()
        )
    )


def locate_edits(
    old_df: DataFrame, new_df: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Return the paragraphs that differ between two ``compute_fingerprints`` results, without needing the texts.

    Each row has ``doc_id``, ``change`` ("removed" or "added"), the zero-based ``section`` and ``paragraph`` indices in
    the version that contains it, and ``n_chars``. Only branches whose hash is missing from the other version are
    expanded, so paragraphs that were only moved or duplicated are not reported. A document present on only one side is
    reported in full. Rows with the same ``doc_id``, including null, are compared as one group.

    With ``by_sentence``, differing paragraphs are also expanded, giving one row per differing ``sentence`` index.
    """
    return _find_unmatched_nodes(old_df, new_df, "removed", by_sentence).unionByName(
        _find_unmatched_nodes(new_df, old_df, "added", by_sentence)
    )


def _find_unmatched_nodes(
    left_df: DataFrame, right_df: DataFrame, change_type: str, by_sentence: bool
) -> DataFrame:
    def anti_join(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
        other_keys = other_nodes.select(
            F.col("doc_id").alias("other_id"), F.col("hash").alias("other_hash")
        )
        return nodes.join(
            other_keys, F.expr("doc_id <=> other_id AND hash = other_hash"), "left_anti"
        )

    def select_roots(trees: DataFrame) -> DataFrame:
        return trees.selectExpr("doc_id", "root AS hash", "sections")

    def explode_sections(nodes: DataFrame) -> DataFrame:
        exploded_df = nodes.selectExpr(
            "doc_id", "posexplode(sections) AS (section, node)"
        )
        return exploded_df.select("doc_id", "section", "node.*")

    def explode_paragraphs(nodes: DataFrame) -> DataFrame:
        exploded_df = nodes.selectExpr(
            "doc_id", "section", "first", "posexplode(paragraphs) AS (step, node)"
        )
        return exploded_df.selectExpr(
            "doc_id", "section", "first + step AS paragraph", "node.*"
        )

    def explode_sentences(nodes: DataFrame) -> DataFrame:
        exploded_df = nodes.selectExpr(
            "doc_id",
            "section",
            "paragraph",
            "posexplode(sentences) AS (sentence, node)",
        )
        return exploded_df.select(
            "doc_id", "section", "paragraph", "sentence", "node.*"
        )

    levels = {"section": explode_sections, "paragraph": explode_paragraphs} | (
        {"sentence": explode_sentences} if by_sentence else {}
    )
    for expand_level in (select_roots, *levels.values()):
        right_df = expand_level(right_df)
        left_df = anti_join(expand_level(left_df), right_df)
    return left_df.select(
        "doc_id", F.lit(change_type).alias("change"), *levels, "n_chars"
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind a value to a lambda variable so Spark does not recompute it wherever another lambda references it."""
    return F.transform(F.array(value), func)[0]


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256)


def _build_paragraph_node(paragraph: Column) -> Column:
    def build_sentence_node(text: Column) -> Column:
        return F.struct(F.xxhash64(text).alias("hash"), F.length(text).alias("n_chars"))

    def chunk_sentence(sentence: Column) -> Column:
        is_long = F.length(sentence) > _MAX_CHUNK_BYTES
        return F.when(
            is_long, _bind_once(sentence.cast("binary"), _content_defined_chunks)
        ).otherwise(F.array(sentence))

    chunks = F.flatten(
        F.transform(
            F.regexp_extract_all(paragraph, F.lit(_SENTENCE_PATTERN), 0), chunk_sentence
        )
    )
    sentences = F.transform(chunks, build_sentence_node).alias("sentences")
    return F.struct(
        _hash("P", paragraph).alias("hash"),
        F.length(paragraph).alias("n_chars"),
        sentences,
    )


def _content_defined_chunks(data: Column) -> Column:
    """Split a sentence's bytes into content-defined chunks.

    Spans with no boundary, such as a single repeated word, fall back to fixed-size chunks.
    """

    def is_candidate_boundary(offset: Column) -> Column:
        is_continuation_byte = F.substring(data, offset + 1, 1).between(
            b"\x80", b"\xbf"
        )
        return (
            F.xxhash64(F.substring(data, offset + 1, 8)) % _AVG_BOUNDARY_DISTANCE == 0
        ) & ~is_continuation_byte

    def split_fixed_size(start: Column, end: Column) -> Column:
        text = F.substring(data, start + 1, end - start).cast("string")
        return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_MAX_CHUNK_BYTES}}}"), 0)

    candidates = F.array_prepend(
        F.filter(F.sequence(F.lit(1), F.length(data) - 1), is_candidate_boundary), 0
    )
    boundaries = F.array_compact(
        _map_adjacent_pairs(
            candidates,
            lambda prev, curr: F.when(curr - prev >= _MIN_BOUNDARY_DISTANCE, curr),
        )
    )
    return F.flatten(
        _map_adjacent_pairs(
            F.concat(F.array(F.lit(0)), boundaries, F.array(F.length(data))),
            split_fixed_size,
        )
    )


def _map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent array elements."""
    return _bind_once(
        values,
        lambda arr: F.zip_with(
            F.slice(arr, 1, F.size(arr) - 1), F.slice(arr, 2, F.size(arr)), func
        ),
    )


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, F.array_join(children["hash"], ""))


def _build_sections(leaves: Column) -> Column:
    def is_boundary(index: Column) -> Column:
        prev_leaf = F.get(leaves, index - 1)
        return (
            (index == 0)
            | (index == F.size(leaves))
            | (prev_leaf["n_chars"] == 0)
            | (prev_leaf["hash"] < _SECTION_BOUNDARY_THRESHOLD)
        )

    def build_section(start: Column, end: Column) -> Column:
        paragraphs = F.slice(leaves, start + 1, end - start)
        return F.struct(
            _parent_hash("S", paragraphs).alias("hash"),
            start.alias("first"),
            paragraphs.alias("paragraphs"),
        )

    return _map_adjacent_pairs(
        F.filter(F.sequence(F.lit(0), F.size(leaves)), is_boundary), build_section
    )


def _weighted_nodes(tree: Column, sign: int) -> Column:
    def build_node(short_hash: Column, weight: Column) -> Column:
        return F.struct(short_hash.alias("hash"), (sign * weight).alias("weight"))

    leaves = F.flatten(tree["sections"]["paragraphs"])
    digests = F.concat(leaves["hash"], tree["sections"]["hash"], F.array(tree["root"]))
    return F.concat(
        F.transform(
            F.flatten(leaves["sentences"]),
            lambda sentence: build_node(sentence["hash"], sentence["n_chars"]),
        ),
        F.transform(digests, lambda digest: build_node(F.xxhash64(digest), F.lit(1))),
    )
