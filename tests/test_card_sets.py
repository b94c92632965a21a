"""Test frequent itemset mining: the physical plan, counts at different maximum sizes, and edge-case decks."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import make_deck, write_tables
from tests.test_scaling import NO_BROADCAST_CONF, get_executed_plan
from tiltyard.models import card_sets
from tiltyard.plans.models.deck_patterns import frequent_card_sets
from tiltyard.sinks.scratch import materialize


def to_itemset_rows(counts: dict, total: int) -> list[dict]:
    return [
        {"cards": list(cards), "decks": count, "support": count / total}
        for cards, count in counts.items()
    ]


def test_itemset_joins_use_int_keys_and_do_not_copy_baskets(
    spark, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        card_sets,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or materialize(df),
    )
    data_dir = write_tables(
        tmp_path, deck_lists=[make_deck(f"deck/{i}", "abcde") for i in range(5)]
    )

    assert frequent_card_sets(spark, data_dir).count() == 10 + 10 + 5

    # Spark plans mark LongType columns with an L suffix after the expression ID.
    join_key_suffixes = re.findall(
        r"BroadcastHashJoin \[\w+#\d+(L?), card_id#\d+(L?)\]", plans[-1]
    )
    assert join_key_suffixes == [("", "")] * 3 and "slice(" not in plans[-1]


@pytest.mark.parametrize("max_size, joins", [(2, {}), (4, NO_BROADCAST_CONF), (5, {})])
def test_itemsets_match_brute_force_subset_counts(
    spark, tmp_path, settings, max_size, joins
):
    settings(joins)
    rng = Random(1)
    decks = [
        {*rng.choice(["abcde", "cdf", "gh"]), *rng.sample("abcdefghijklmnop", 3)}
        for _ in range(60)
    ]
    decks += decks[:10]
    sizes = range(2, max_size + 1)
    counts = Counter(
        cards
        for deck in decks
        for size in sizes
        for cards in combinations(sorted(deck), size)
    )
    data_dir = write_tables(
        tmp_path,
        deck_lists=[make_deck(f"deck/{i}", deck) for i, deck in enumerate(decks)],
    )

    result_df = frequent_card_sets(spark, data_dir, max_size=max_size)

    assert_same_rows(
        result_df,
        [row for row in to_itemset_rows(counts, len(decks)) if row["decks"] >= 5],
    )


def test_ignores_blank_cards_and_merges_rows_with_same_url(spark, tmp_path):
    null_cards = [
        None,
        {"section": "Pitch 1", "card": None},
        {"section": None, "card": "a"},
    ]
    decks = [
        {"decklist_url": "null", "cards": None},
        {"decklist_url": "blank", "cards": null_cards},
        make_deck("empty", []),
    ]
    decks += [
        make_deck("plain", ["a", "", "b", "a"]),
        make_deck(None, "c"),
        make_deck(None, "d"),
        *[make_deck("twice", "xy")] * 2,
    ]

    result_df = frequent_card_sets(
        spark, write_tables(tmp_path, deck_lists=decks), min_decks=1
    )

    duplicate_url_counts = {"xx": 1, "xy": 4, "yy": 1, "xxy": 2, "xyy": 2, "xxyy": 1}
    assert_same_rows(
        result_df, to_itemset_rows({"ab": 1, "cd": 1} | duplicate_url_counts, total=5)
    )
