"""Group decks into lineages. Each input row is a ``decklist_url`` with distinct ``cards``.

Two decks are one edit apart exactly when dropping at most one card from each leaves the same cards. This avoids
pairwise comparison: each deck emits its leave-one-out signatures and is linked to the minimum URL for each signature.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiltyard.models.components import connected_components
from tiltyard.operators.skew import join_skewed_lookup
from tiltyard.sinks.scratch import materialize

# A signature is the XOR of the card hashes, so dropping a card is one more XOR. Two 64-bit columns give 128 bits.
_SIGNATURE_COLUMNS = ["low", "high"]


def families(decks: DataFrame) -> DataFrame:
    """Return each deck's ``family`` (all decks connected to it by single-card edits) and the family's size."""
    signature_exprs = [
        f"aggregate(cards, 0L, (bits, card) -> bits ^ xxhash64('{column}', card)) AS {column}"
        for column in _SIGNATURE_COLUMNS
    ]
    decks = materialize(decks.selectExpr("*", *signature_exprs))
    signatures = _leave_one_out_signatures(decks)

    # Most signatures occur once. Counting them needs no URLs, which keeps the rows of the large shuffle small.
    duplicates = materialize(
        join_skewed_lookup(
            signatures,
            signatures.groupBy(_SIGNATURE_COLUMNS).count().filter("count > 1"),
            _SIGNATURE_COLUMNS,
        )
    )
    representatives = duplicates.groupBy(_SIGNATURE_COLUMNS).agg(
        F.min("decklist_url").alias("first_url")
    )
    signature_edges = join_skewed_lookup(
        duplicates, representatives, _SIGNATURE_COLUMNS
    ).selectExpr("decklist_url AS a", "first_url AS b")
    edges = signature_edges.union(decks.select("decklist_url", "decklist_url"))
    return connected_components(edges).toDF("decklist_url", "family", "family_size")


def _leave_one_out_signatures(decks: DataFrame) -> DataFrame:
    """Return each deck's full signature and, if it has more than one card, its signature with each card removed."""
    exploded = decks.selectExpr(
        "*",
        "explode(array_append(IF(size(cards) > 1, cards, array()), NULL)) AS dropped",
    )
    signature_exprs = [
        f"IF(dropped IS NULL, {column}, {column} ^ xxhash64('{column}', dropped)) AS {column}"
        for column in _SIGNATURE_COLUMNS
    ]
    return exploded.selectExpr("decklist_url", *signature_exprs)
