"""Tests of the pseudonyms; all numbers and addresses are made up for the tests."""

import re

import pytest

from ledgerlake.llm import pii

CARD = "4111 1111 1111 1111"


@pytest.fixture(scope="module")
def changed(spark):
    def change(texts: list[str]) -> list[str]:
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return [r["text"] for r in pii.pseudonymise(docs, "key").orderBy("doc_id").collect()]

    return change


def test_cards_beside_other_numbers_are_replaced(changed):
    around = ["{}", "{} 12/25", "{} 123", "12 {}", "12345 {}", "2024 {} 7", "no. 9 {} 12 345 6789", "{} {}"]
    new = changed([a.replace("{}", CARD) for a in around])
    assert re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", new[0]) and new[0] != CARD
    assert new == [a.replace("{}", new[0]) for a in around]
    solid = changed(["4111111111111111", "4111111111111111 123", "77 4111111111111111"])
    assert solid == [solid[0], f"{solid[0]} 123", f"77 {solid[0]}"] and solid[0] == new[0].replace(" ", "")


def test_other_data_after_a_card_is_replaced_too(changed):
    others = ["2024-05-17", "078-05-1120", "212-555-0187", "10.20.30.40", "12ab@example.org"]
    card, *new = changed([CARD, *others, *(f"{CARD} {o}" for o in others)])
    assert new[5:] == [f"{card} {n}" for n in new[:5]]
    assert not set(others) & set(new)


def test_numbers_without_a_card_stay(changed):
    texts = ["4111 1111 1111 1112", "1234567890123", "1 2 3"]
    assert changed(texts) == texts
