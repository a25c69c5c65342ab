"""Card and bank account numbers in texts, told from look-alikes by their check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ALONE, _ENDS = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
# A card number: 13 to 19 digits, or four groups of four with a space or a hyphen between all of them.
# Groups are looked for from every place, as a number may begin within a longer row of groups.
_CARD = rf"{_ALONE}([0-9]{{13,19}}){_ENDS}"
_CARD_GROUPS = rf"{_ALONE}(?=([0-9]{{4}}([ -])[0-9]{{4}}\2[0-9]{{4}}\2[0-9]{{4}}){_ENDS})"
# An international bank account number: country, two check digits, and 11 to 30 characters, or groups of
# four with a space between, of which the last may be shorter. This finds the longest row of groups.
_ACCOUNT = rf"{_ALONE}([A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}){_ENDS}"
_ACCOUNT_GROUPS = rf"{_ALONE}(?=([A-Z]{{2}}[0-9]{{2}}(?: [A-Z0-9]{{4}}{_ENDS}){{2,7}}(?: [A-Z0-9]{{1,3}}{_ENDS})?))"


def _characters(number: Column) -> Column:
    return F.regexp_extract_all(number, F.lit("[A-Z0-9]"), F.lit(0))


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a text add up to a multiple of ten, with every second one from the right
    doubled and its own digits added."""

    def value(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * (1 + place % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.reverse(_characters(number)), value), F.lit(0), lambda total, x: total + x) % 10 == 0


def passes_mod_97(number: Column) -> Column:
    """Whether an account number leaves 1 when divided by 97, its first four characters moved to the
    end and letters read as 10 to 35."""
    characters = _characters(number)
    moved = F.concat(F.slice(characters, F.lit(5), F.size(characters)), F.slice(characters, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        letter = character >= "A"
        return (rest * F.when(letter, 100).otherwise(10) + F.when(letter, F.ascii(character) - 55).otherwise(F.ascii(character) - 48)) % 97

    return F.aggregate(moved, F.lit(0), step) == 1


def _readings(groups: Column) -> Column:
    """All numbers that a row of groups can be read as: it may end after any group, and after four
    groups at the earliest or a fourth one that is cut short."""
    ends = F.filter(F.sequence(F.lit(19), F.greatest(F.length(groups), F.lit(19)), F.lit(5)), lambda n: n <= F.length(groups))
    whole = F.when(F.length(F.replace(groups, F.lit(" "))).between(15, 34), groups)
    return F.array_append(F.transform(ends, lambda n: F.substring(groups, F.lit(1), n)), whole)


def payment_kinds(text: Column) -> Column:
    """The kinds of payment numbers in a text, of ``account`` and ``card``, in this order. An account
    number passes the check of remainders by 97, a card number that of Luhn, and no letter or digit
    stands next to it. Null texts have none."""
    cards = F.concat(*[F.regexp_extract_all(text, F.lit(p), F.lit(1)) for p in (_CARD, _CARD_GROUPS)])
    rows = F.regexp_extract_all(text, F.lit(_ACCOUNT_GROUPS), F.lit(1))
    accounts = F.concat(F.regexp_extract_all(text, F.lit(_ACCOUNT), F.lit(1)), F.flatten(F.transform(rows, _readings)))
    found = F.array(F.when(F.exists(accounts, passes_mod_97), "account"), F.when(F.exists(cards, passes_luhn), "card"))
    return F.array_compact(found)
