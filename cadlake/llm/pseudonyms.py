"""Replaces personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is a row of digits, letters or parts, each with its own range. A
Feistel network permutes these rows: in turn, each half is shifted by a keyed
hash of the other, part by part. So a phone number becomes a phone number, a
date a date, a card number one with a right check digit, equal values get equal
pseudonyms in every document, and without the key nothing leads back.

Long numbers with a wrong check digit are no card numbers (but order numbers
or times, say) and stay.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import jobs

KEY_SETTING = "spark.cadlake.pseudonyms.key"

ROUNDS = 8

# What is replaced, in order of precedence. Each begins where no longer word or
# number does, so that a search takes time in proportion to the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "secret": r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])(?=[0-9]*+[A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]){3}[0-9]{4}(?![0-9A-Za-z])|(?<![0-9A-Za-z])[0-9]{13,19}(?![0-9A-Za-z])",
}
ANY = "|".join(PATTERNS.values())

# Every value has one of these; texts without are done after a quick look.
HINT = "[0-9@]"

# Dates are a year and a day of 365 each, from here on; the last weeks of 2099 have no place and stay.
FIRST_DAY, YEARS = "1900-01-01", 200


def permute(parts: Column, sizes: Column, key: str) -> Column:
    """A keyed permutation of integer arrays; part ``i`` stays below ``sizes[i]``."""
    half = F.ceil(F.size(parts) / 2).cast("int")
    sides = lambda a: (F.slice(a, F.lit(1), half), F.slice(a, half + 1, F.size(a) - half))
    (left, right), (left_sizes, right_sizes) = sides(parts), sides(sizes)
    start = F.struct(left.alias("a"), right.alias("b"), left_sizes.alias("m"), right_sizes.alias("n"))

    def shifted(side: Column, limits: Column, other: Column, turn: Column) -> Column:
        # 128 hexadecimal digits: four for each of up to 32 parts.
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), F.size(side).cast("string"),
                                    F.array_join(other.cast("array<string>"), ",")).cast("binary"), 512)
        moved = F.transform(F.zip_with(side, limits, lambda v, m: F.struct(v.alias("v"), m.alias("m"))), lambda x, i: F.struct(
            x.v.alias("v"), x.m.alias("m"), i.alias("i")))
        return F.transform(moved, lambda x: F.pmod(
            x.v + F.conv(F.substring(digest, F.pmod(x.i, F.lit(32)) * 4 + 1, F.lit(4)), 16, 10).cast("int"), x.m))

    def turn(state: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(F.when(even, shifted(state.a, state.m, state.b, k)).otherwise(state.a).alias("a"),
                        F.when(even, state.b).otherwise(shifted(state.b, state.n, state.a, k)).alias("b"),
                        state.m.alias("m"), state.n.alias("n"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s.a, s.b))


def _characters(value: Column, key: str) -> Column:
    """Every digit becomes a digit, every ASCII letter a letter of its case; the rest stays."""
    characters = F.split(value, "")
    first = lambda c: (F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).when(c.rlike("[A-Z]"), 65))
    moving = F.filter(characters, lambda c: c.rlike("[0-9A-Za-z]"))
    permuted = permute(F.transform(moving, lambda c: F.ascii(c) - first(c)),
                       F.transform(moving, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26)), key)
    renewed = F.zip_with(moving, permuted, lambda c, v: F.char(first(c) + v))
    return _filled(value, "[0-9A-Za-z]", renewed)


def _filled(value: Column, pattern: str, renewed: Column) -> Column:
    """``value`` with the matches of ``pattern`` replaced by the items of ``renewed``."""
    return F.array_join(F.flatten(F.zip_with(F.split(value, pattern, -1), renewed, lambda gap, new: F.array(
        gap, F.coalesce(new, F.lit(""))))), "")


def _digits(value: Column) -> Column:
    return F.transform(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)), lambda d: d.cast("int"))


def _same(size: int, parts: Column) -> Column:
    return F.transform(parts, lambda _: F.lit(size))


def _luhn(payload: Column) -> Column:
    """The check digit of a card number without its last digit."""
    doubled = F.transform(F.reverse(payload), lambda d, i: F.when(i % 2 == 0, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.pmod(10 - F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10, F.lit(10))


def _card(value: Column, key: str) -> Column:
    """A number whose check digit is wrong stays."""
    digits = _digits(value)
    payload = F.slice(digits, F.lit(1), F.size(digits) - 1)
    renewed = permute(payload, _same(10, payload), key)
    return F.when(F.element_at(digits, -1) == _luhn(payload), _filled(
        value, "[0-9]", F.concat(renewed, F.array(_luhn(renewed))).cast("array<string>"))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits change, the country code stays."""
    digits = _digits(value)
    country = F.size(digits) - 10
    own = F.slice(digits, country + 1, F.lit(10))
    return _filled(value, "[0-9]", F.concat(F.slice(digits, F.lit(1), country), permute(own, _same(10, own), key))
                   .cast("array<string>"))


def _hexadecimal(value: Column, key: str) -> Column:
    """Letters keep their case; where a digit was, a letter has that of the value's first letter."""
    characters = F.split(value, "")
    digits = F.transform(characters, lambda c: F.conv(c, 16, 10).cast("int"))
    capital = lambda c: c.rlike("[A-F]") | (c.rlike("[0-9]") & value.rlike("^[0-9]*[A-F]"))
    new = lambda v: F.conv(v.cast("string"), 10, 16)
    return F.array_join(F.zip_with(characters, permute(digits, _same(16, digits), key),
                                   lambda c, v: F.when(capital(c), new(v)).otherwise(F.lower(new(v)))), "")


def _date(value: Column, key: str) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    parts = permute(F.array(F.floor(day / 365).cast("int"), day % 365), F.array(F.lit(YEARS), F.lit(365)), key)
    renewed = F.date_add(F.lit(FIRST_DAY).cast("date"), parts[0] * 365 + parts[1])
    return F.when(day.between(0, YEARS * 365 - 1), F.date_format(renewed, "yyyy-MM-dd")).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``."""
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    address = F.split(value, r"\.").cast("array<int>")
    return (F.when(is_a("email"), F.concat(_characters(F.substring_index(value, "@", 1), f"{key}|email"), F.lit("@"),
                                           _characters(F.substring_index(value, "@", -1), f"{key}|host")))
            .when(is_a("date"), _date(value, f"{key}|date"))
            .when(is_a("ip"), F.array_join(permute(address, _same(256, address), f"{key}|ip").cast("array<string>"), "."))
            .when(is_a("phone"), _phone(value, f"{key}|phone"))
            .when(is_a("secret"), _hexadecimal(value, f"{key}|secret"))
            .otherwise(_card(value, f"{key}|card")))


def pseudonymised(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with every personal value in the text replaced; all else stays as it is.

    ``key`` is the secret: the same key gives the same pseudonyms in every run.
    Null and empty texts stay. What only looks like a value (an address part
    over 255, a 13th month) isn't one; a day that the month lacks stays.
    """
    text = F.col(text_column)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    return docs.withColumn(text_column, F.when(text.rlike(HINT), _filled(text, ANY, values)).otherwise(text))


def secret_key(spark: SparkSession) -> str:
    """The secret that the session's setting ``spark.cadlake.pseudonyms.key`` holds.

    Without one, a new random secret is drawn: equal values then stay linked
    within one result, but not from run to run, and nobody can reverse them.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def corpus_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root`` with pseudonyms for personal values."""
    return pseudonymised(jobs.table(spark, root, "documents"), secret_key(spark))
