"""Parsing text into templates in which numbers, names and units are typed slots."""

import re
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    Tokens,
    lengths_to_offsets,
    string_hashes,
    window_hashes,
)


class TokenKind(IntEnum):
    """Token type. Every kind except `WORD` is a slot whose value may change when a question is rewritten."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


# Matches a run of letters, a number or a unit symbol. Punctuation and whitespace are ignored.
TOKEN_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[$€£¥%°]")

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and other measures. Plurals with a trailing "s" also match.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot feet
    yard mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter liter millilitre litre cup
    pint quart gallon sec second min minute hr hour day week month year mph kph $ € £ ¥ cent dollar euro yen
    % percent ° degree watt volt
""".split()

# Common sentence-initial English words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    after all an and are as at before but by calculate can compute did do does each every find for from given he her his
    how if in is it its let on our she so solve suppose that the their then there these they this those to was we
    were what when where which while who why will with you your
""".split()


@dataclass(frozen=True)
class Template:
    """A batch of tokenized texts, storing each token's row index, kind and the hash of its lowercase form."""

    rows: np.ndarray
    kinds: np.ndarray
    values: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array) -> "Template":
        """Tokenize and classify each token without context. A name is a capitalised word of two or more letters."""
        tokens = Tokens.find(texts, TOKEN_PATTERN)
        lowercased = pc.utf8_lower(tokens.spellings)

        def is_in(words: list[str]) -> np.ndarray:
            return np.asarray(pc.is_in(lowercased, pa.array(words)))

        is_number = np.asarray(
            pc.utf8_is_decimal(pc.utf8_slice_codeunits(lowercased, 0, 1))
        ) | is_in(NUMBER_WORDS)
        is_unit = is_in([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)])
        is_capitalised = np.asarray(pc.utf8_is_title(tokens.spellings)) & (
            np.asarray(pc.utf8_length(lowercased)) > 1
        )
        is_name = is_capitalised & ~is_in(SENTENCE_OPENERS)
        kinds = np.select(
            [is_number, is_unit, is_name],
            [TokenKind.NUMBER, TokenKind.UNIT, TokenKind.NAME],
            TokenKind.WORD,
        )
        return cls(
            tokens.rows,
            kinds.astype(np.int8)[tokens.ids],
            string_hashes(lowercased)[tokens.ids],
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of `width` tokens that lies within a single text.

        Slots are hashed by kind. Windows that are mostly slots are hashed by token value instead, since they would
        otherwise match any list of numbers or names.
        """
        is_slot = self.kinds != TokenKind.WORD
        cumulative_slots = lengths_to_offsets(is_slot)
        hashes = np.where(
            2 * (cumulative_slots[width:] - cumulative_slots[:-width]) > width,
            window_hashes(self.values, width),
            window_hashes(np.where(is_slot, self.kinds, self.values), width),
        )
        starts = np.flatnonzero(self.rows[: len(hashes)] == self.rows[width - 1 :])
        return starts, hashes[starts]
