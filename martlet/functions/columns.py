"""Column expressions of the marts: parsing, age bands, currency conversion and flags.

Everything is a built-in Spark expression, so it runs inside whole-stage
codegen; nothing here calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(27,17)"
"""Prices as written in the export: below 1.02 with at most 17 decimals."""
RATE_TYPE = "decimal(18,8)"
"""Exchange rates, rounded to 8 decimals."""
CONVERTED_PRICE_TYPE = "decimal(28,17)"
"""A price times a rate, rounded half up to 17 decimals."""
AMOUNT_TYPE = "decimal(38,17)"
"""Sums of prices."""
RATES_SCHEMA = f"map<string,{RATE_TYPE}>"


def _fail_unless_parsed(parsed: Column, raw: Column, what: str) -> Column:
    return F.when(
        parsed.isNull() & raw.isNotNull(),
        F.raise_error(F.concat(F.lit(f"{what}: "), raw)),
    ).otherwise(parsed)


def parse_day(text: Column) -> Column:
    """ISO ``YYYY-MM-DD`` text as a date; unparsable text fails the query."""
    return _fail_unless_parsed(F.try_to_date(text, "yyyy-MM-dd"), text, "not an ISO date")


def parse_price(text: Column, *, required: bool = False) -> Column:
    """Decimal text read exactly as ``decimal(27,17)``; anything else fails the query.

    With ``required``, a missing price fails too: a sum or a dearest article
    that silently skipped it would be wrong.
    """
    parsed = _fail_unless_parsed(text.try_cast(PRICE_TYPE), text, "not a decimal price")
    if required:
        return F.when(text.isNull(), F.raise_error(F.lit("a purchase has no price"))).otherwise(parsed)
    return parsed


def article_key(text: Column) -> Column:
    """Article id text read as a number when it is all digits, else NULL.

    Leading zeros do not matter; junk such as ``n/a`` or empty text gives NULL
    and therefore matches no catalogue row.
    """
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def short_id(text: Column) -> Column:
    """An id as bytes, different for different texts; a hexadecimal id takes half the room.

    Customer ids are such texts of 64 characters, most of what a purchase sends over the network.
    """
    same = F.lower(F.hex(F.unhex(text))) == text
    return F.when(same, F.concat(F.lit(b"\x00"), F.unhex(text))).otherwise(F.concat(F.lit(b"\x01"), text.cast("binary")))


def long_id(short: Column) -> Column:
    """The text of a ``short_id``."""
    rest = F.substring(short, 2, 2**31 - 1)
    return F.when(F.substring(short, 1, 1) == F.lit(b"\x00"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def _with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def rate_map(rates_text: Column) -> Column:
    """The dictionary literal of exchange rates as a map with upper-case keys.

    Single or double quotes, key case and spacing do not matter; values are
    rounded to 8 decimals; of a repeated key the first value wins.  Text that is
    not a dictionary gives NULL.
    """

    def first_values(rates: Column) -> Column:
        keys = F.map_keys(rates)
        entries = F.filter(F.map_entries(rates), lambda e, i: F.array_position(keys, e["key"]) == i + 1)
        repeated = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(repeated, F.map_from_entries(entries)).otherwise(rates)

    return _with_value(F.from_json(F.upper(rates_text), RATES_SCHEMA), first_values)


def checked_rate_map(rates_text: Column) -> Column:
    """``rate_map`` that fails the query on text that does not parse."""
    return _with_value(rate_map(rates_text), lambda rates: _fail_unless_parsed(rates, rates_text, "exchange rates do not parse"))


RATE_NUMBER = r"[+-]?[0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?"
"""A JSON number as written in the rate dictionaries."""


def exchange_rate(rates_text: Column, target: str) -> Column:
    """Rate into ``target`` read from the row's own rate text; NULL when absent.

    Only the one needed entry is read: the value after the first ``'KEY':`` in
    the upper-cased text, with either quote style, any spacing and an optionally
    quoted number, so a repeated key gives its first value, as in
    ``rate_map``.  This skips building a whole map per row.  The value must be
    a number as a whole: ``'1,1'`` or ``1.2.3`` is no rate.
    """
    entry = f"[\"']{_regex_quote(target.upper())}[\"']\\s*:\\s*(\"[^\"]*\"|'[^']*'|[^,}}]*)\\s*[,}}]"
    value = F.regexp_extract(F.upper(rates_text), entry, 1)
    number = F.regexp_extract(value, f"^([\"']?)({RATE_NUMBER})\\1\\s*\\z", 2)
    return F.nullif(number, F.lit("")).try_cast(RATE_TYPE)


def _regex_quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in text)


def convert_price(price: Column, currency: Column, rates_text: Column, target: str) -> Column:
    """Price in ``target`` currency as ``decimal(28,17)``.

    A row already in the target currency keeps its price and never reads its
    rates.  Otherwise the price is multiplied by the row's rate into the target
    (rounded half up to 17 decimals); a missing rate fails the query.
    """
    target_col = F.lit(target.upper())
    rate = exchange_rate(rates_text, target)
    needed = F.coalesce(
        rate,
        F.raise_error(
            F.concat(F.lit("no exchange rate into "), target_col, F.lit(" in "), F.coalesce(rates_text, F.lit("NULL")))
        ).cast(RATE_TYPE),
    )
    return F.when(currency == target_col, price).otherwise(price * needed).cast(CONVERTED_PRICE_TYPE)


def priced_in(targets: list[str], wanted: Column | None = None) -> Column:
    """A purchase's price in each target currency, as an array of ``dm_currency, dm_price``.

    Computed once per row before any join, so that the rate text need not travel.
    With ``wanted``, an array of currencies, only those are converted.
    """
    prices = []
    for target in map(str.upper, targets):
        price = convert_price(F.col("price"), F.col("currency"), F.col("current_exchange_rate"), target)
        pair = F.struct(F.lit(target).alias("dm_currency"), price.alias("dm_price"))
        prices.append(pair if wanted is None else F.when(F.array_contains(wanted, target), pair))
    return F.array_compact(F.array(*prices))


def age_group(age: Column) -> Column:
    """``S`` for a missing age or under 23, ``R`` over 59, otherwise ``A``."""
    return F.when(age.isNull() | (age < 23), "S").when(age > 59, "R").otherwise("A")


def loyalty_flag(loyal_months_nr: Column, level: Column | int) -> Column:
    """1 when the streak reaches the level, else 0 (also for a NULL streak)."""
    level_col = F.lit(level) if isinstance(level, int) else level
    return F.when(loyal_months_nr >= level_col, 1).otherwise(0).cast("int")


def offer_flag(customer_loyality: Column, club_member_status: Column, fashion_news_frequency: Column) -> Column:
    """1 for a loyal, ``ACTIVE`` member reading the news ``Regularly`` (exact text), else 0."""
    return (
        F.when(
            (customer_loyality == 1)
            & (club_member_status == "ACTIVE")
            & (fashion_news_frequency == "Regularly"),
            1,
        )
        .otherwise(0)
        .cast("int")
    )
