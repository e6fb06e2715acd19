"""Cards beside other numbers, and phone numbers of all sorts. All values are made up for the test."""

import pytest

from supplystar.llm import pseudonyms

CARD = "4111 1111 1111 1111"


@pytest.mark.parametrize("text", [f"card {CARD} 12/26", f"{CARD} 123", f"order 7 {CARD}", f"71 234 {CARD} 9", f"{CARD} 5500 0000 0000 0004"])
def test_cards_beside_other_numbers_are_replaced(text):
    masked, spans = pseudonyms.mask(text, b"k")
    assert pseudonyms.mask(CARD, b"k")[0] in masked and CARD not in masked
    assert {span["kind"] for span in spans} == {"card"}
    assert pseudonyms.mask(masked, b"k", back=True)[0] == text


def test_other_values_in_a_run_of_digits_are_replaced():
    masked, spans = pseudonyms.mask(f"7 555-234-4567 {CARD} 12/10/2025", b"k")
    assert [span["kind"] for span in spans] == ["phone", "card", "date"]


@pytest.mark.parametrize("number", ["+1 (139) 555-2766", "(091) 555-3384", "212-155-0101", "212-555-0101"])
def test_phone_numbers_with_any_area_code_are_replaced(number):
    masked, spans = pseudonyms.mask(f"call {number} now", b"k")
    assert number not in masked and [span["kind"] for span in spans] == ["phone"]
    assert pseudonyms.mask(masked, b"k", back=True)[0] == f"call {number} now"
