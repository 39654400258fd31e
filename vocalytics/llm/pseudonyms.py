"""Format-preserving pseudonyms for personal data, with built-in functions.

Card, phone, account and social security numbers, network addresses, dates,
mail addresses, secrets and access keys are found by pattern and, where the kind has a rule,
validated. Each value is read as digits of its own radix and permuted by a keyed
Feistel network over these digits, so its format stays, equal values get equal
pseudonyms in every document, and different values different ones. Check digits
are computed anew, so a valid card number becomes another valid one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, HEX, LETTERS = "0123456789", "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789"
MIXED = LETTERS + "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,8}\.[A-Za-z]{2,24}"
_SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+\d)(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
#: Prefixes of access keys that services give out.
_ISSUED = r"(?:AKIA|ASIA|AIza|gh[opsur]_|glpat-|xox[abprs]-|[prs]k_(?:live|test)_)"
_ACCESS_KEY = rf"(?<![0-9A-Za-z]){_ISSUED}(?=[A-Za-z]*+\d)[0-9A-Za-z]{{16,}}+"
_LONG_ADDRESS = (
    r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?=[A-Fa-f]*\d)(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})(?::[0-9A-Fa-f]{1,4}){0,5}::"
    r"(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![0-9A-Za-z:])"
)
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
_DATE = r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d/-]|\.\d)"
_ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
#: Three groups; or a country code and 8 to 15 digits in any groups; or a trunk zero and pairs or two groups.
_PHONE = (
    r"(?<![\d+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}(?![\d-])"
    r"|\+[1-9](?:[ .()/-]{0,3}\d){7,14}(?![\d-])|0\d(?:[ .-]\d\d){4}(?![\d-]|[ .]\d)|0\d{2,4}[ /-]\d{5,8}(?![\d-]|[ .]\d))"
)
#: Tried in this order at each place of a text. Each has a digit or an @.
ANY = "|".join((_MAIL, _SECRET, _ACCESS_KEY, _LONG_ADDRESS, _ADDRESS, _DATE, _ACCOUNT, _SOCIAL, _CARD, _PHONE))

#: Dates from 1900-01-01 to 2100-05-01: as many as two digits of these radixes count.
FIRST_DATE, DATE_RADIXES = "1900-01-01", (271, 270)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _permute(values: Column, radixes: Column, kind: str, key: Column) -> Column:
    """Permutes an array of digits. The halves take turns in being shifted,
    digit by digit, by a keyed hash of the other."""
    n = F.size(values)
    half = F.floor((n + 1) / 2).cast("int")

    def step(bound: Column, state: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        fixed = F.when(first, F.slice(state, half + 1, n)).otherwise(F.slice(state, F.lit(1), half))
        known = F.array_join(fixed.cast("array<string>"), ",")
        message = F.concat_ws("|", key, F.lit(kind), n.cast("string"), turn.cast("string"), known)

        def shift(seed: Column, value: Column, i: Column) -> Column:
            moves = F.when(first, i < half).otherwise(i >= half)
            # Seven hex digits of the hash for each digit; halves longer than 16 take them again.
            drawn = F.conv(F.substring(seed, (i % 16) * 8 + 1, F.lit(7)), 16, 10).cast("long")
            return F.when(moves, (value + drawn) % F.get(bound, i)).otherwise(value)

        return _let(F.sha2(message, 512), lambda seed: F.transform(state, lambda value, i: shift(seed, value, i)))

    turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return _let(radixes, lambda bound: F.aggregate(turns, values, lambda state, turn: step(bound, state, turn)))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _symbols(text: Column, alphabet: str) -> Column:
    """Places in ``alphabet`` of the characters that are in it."""
    kept = F.regexp_replace(F.lower(text), f"[^{alphabet}]", "")
    return F.transform(_characters(kept), lambda c: F.instr(F.lit(alphabet), c).cast("long") - 1)


def _same(values: Column, radix: int) -> Column:
    return F.transform(values, lambda _: F.lit(radix).cast("long"))


def _refill(text: Column, values: Column, alphabet: str) -> Column:
    """``text`` with its alphabet characters replaced in order. Text without
    lower-case letters stays so."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def put(new: Column, state: Column, char: Column) -> Column:
        found = F.instr(F.lit(alphabet), F.lower(char)) > 0
        place = F.get(new, state["at"]).cast("int") + 1
        return F.struct(
            F.concat(state["out"], F.when(found, F.substring(F.lit(alphabet), place, F.lit(1))).otherwise(char)).alias("out"),
            (state["at"] + F.when(found, 1).otherwise(0)).alias("at"),
        )

    filled = _let(values, lambda new: F.aggregate(_characters(text), start, lambda s, c: put(new, s, c), lambda s: s["out"]))
    return F.when(F.upper(text) == text, F.upper(filled)).otherwise(filled)


def _luhn_sum(values: Column) -> Column:
    """Sum of digits where every second from the last but one counts double."""

    def weighed(own: Column) -> Column:
        twice = F.transform(
            own, lambda v, i: F.when((F.size(own) - i) % 2 == 0, 2 * v - F.when(v > 4, 9).otherwise(0)).otherwise(v)
        )
        return F.aggregate(twice, F.lit(0).cast("long"), lambda total, v: total + v)

    return _let(values, weighed)


def _card(value: Column, key: Column) -> Column:
    def renewed(digits: Column) -> Column:
        body = F.slice(digits, F.lit(1), F.size(digits) - 1)
        return _let(_permute(body, _same(body, 10), "card", key), checked)

    def checked(new: Column) -> Column:
        check = (10 - _luhn_sum(F.concat(new, F.array(F.lit(0).cast("long")))) % 10) % 10
        return _refill(value, F.concat(new, F.array(check)), DIGITS)

    valid = _luhn_sum(_symbols(value, DIGITS)) % 10 == 0
    return F.when(valid, _let(_symbols(value, DIGITS), renewed)).otherwise(value)


def _remainder(text: Column) -> Column:
    """A number with letters for 10 to 35, modulo 97."""
    codes = F.transform(_characters(text), lambda c: F.conv(c, 36, 10).cast("long"))
    return F.aggregate(codes, F.lit(0).cast("long"), lambda r, c: (r * F.when(c > 9, 100).otherwise(10) + c) % 97)


def _account(value: Column, key: Column) -> Column:
    """International account numbers: the digits after the country change."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substring(plain, 1, 2), F.substring(plain, 5, 40)

    def checked(new: Column) -> Column:
        check = F.lpad((98 - _remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        return _respaced(value, F.concat(country, check, new))

    valid = _remainder(F.concat(body, F.substring(plain, 1, 4))) == 1
    return F.when(valid, _let(_plain(body, "account", DIGITS, key), checked)).otherwise(value)


def _respaced(value: Column, plain: Column) -> Column:
    """``plain`` with the spaces of ``value``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(bound: Column, state: Column, char: Column) -> Column:
        space = char == " "
        return F.struct(
            F.concat(state["out"], F.when(space, char).otherwise(F.substring(bound, state["at"], F.lit(1)))).alias("out"),
            (state["at"] + F.when(space, 0).otherwise(1)).alias("at"),
        )

    return _let(plain, lambda bound: F.aggregate(_characters(value), start, lambda s, c: put(bound, s, c), lambda s: s["out"]))


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    new = F.array_join(_permute(parts, _same(parts, 256), "address", key).cast("array<string>"), ".")
    return F.when(F.forall(parts, lambda p: p < 256), new).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Dates move within two centuries. With slashes and the year last, the
    first number is the month if it can be; the others never become such."""
    day_first = (F.substring(value, 3, 1) == "/") & (F.substring(value, 1, 2).cast("int") > 12)
    form = (
        F.when(F.substring(value, 5, 1) == "-", "yyyy-MM-dd")
        .when(F.substring(value, 5, 1) == "/", "yyyy/MM/dd")
        .when(F.substring(value, 3, 1) == ".", "dd.MM.yyyy")
        .when(day_first, "dd/MM/yyyy")
        .otherwise("MM/dd/yyyy")
    )
    first, (a, b) = F.lit(FIRST_DATE).cast("date"), DATE_RADIXES
    number = F.datediff(F.try_to_timestamp(value, form).cast("date"), first).cast("long")
    radixes = F.array(F.lit(a).cast("long"), F.lit(b).cast("long"))

    def move(n: Column) -> Column:
        new = _permute(F.array(F.floor(n / b), n % b), radixes, "date", key)
        return _let(new, lambda digits: digits[0] * b + digits[1])

    # Walks on along the permutation until the day can't be taken for a month.
    def walk(n: Column, turn: Column) -> Column:
        done = (turn > 0) & (~day_first | (F.dayofmonth(F.date_add(first, n.cast("int"))) > 12))
        return F.when(done, n).otherwise(move(n))

    new = F.aggregate(F.sequence(F.lit(0), F.lit(63)), number, walk)
    inside = (number >= 0) & (number < a * b)
    return F.when(inside, F.call_function("date_format", F.date_add(first, new.cast("int")), form)).otherwise(value)


def _plain(value: Column, kind: str, alphabet: str, key: Column) -> Column:
    new = _let(_symbols(value, alphabet), lambda own: _permute(own, _same(own, len(alphabet)), kind, key))
    return _refill(value, new, alphabet)


def _spelled(value: Column, kind: str, alphabet: str, key: Column) -> Column:
    """The pseudonym of a text that has no other characters than ``alphabet``,
    in time that grows with its length."""
    places = F.transform(_characters(value), lambda c: F.instr(F.lit(alphabet), c).cast("long") - 1)
    new = _let(places, lambda own: _permute(own, _same(own, len(alphabet)), kind, key))
    return F.array_join(F.transform(new, lambda v: F.substring(F.lit(alphabet), v.cast("int") + 1, F.lit(1))), "")


def _secret(value: Column, key: Column) -> Column:
    new = _spelled(F.lower(value), "secret", HEX, key)
    return F.when(F.upper(value) == value, F.upper(new)).otherwise(new)


def _access_key(value: Column, key: Column) -> Column:
    """The prefix, which names the service, stays."""
    issued = F.regexp_extract(value, f"^{_ISSUED}", 0)
    return F.concat(issued, _spelled(F.substring(value, F.length(issued) + 1, F.length(value)), "access", MIXED, key))


def _mail(value: Column, key: Column) -> Column:
    at = F.instr(value, "@")
    return F.concat(_plain(F.substring(value, F.lit(1), at - 1), "mail", LETTERS, key), F.substring(value, at, F.length(value)))


def _phone(value: Column, key: Column) -> Column:
    """The country code stays."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=\D)", 0)
    return F.concat(country, _plain(F.substring(value, F.length(country) + 1, F.length(value)), "phone", DIGITS, key))


def _social(value: Column, key: Column) -> Column:
    valid = ~value.rlike(r"^(000|666|9\d\d)|-00-|-0000$")
    return F.when(valid, _plain(value, "social", DIGITS, key)).otherwise(value)


def _is(value: Column, pattern: str) -> Column:
    return value.rlike(f"^(?:{pattern})$")


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value; one that fails its check stays."""
    return (
        F.when(_is(value, _MAIL), _mail(value, key))
        .when(_is(value, _SECRET), _secret(value, key))
        .when(_is(value, _ACCESS_KEY), _access_key(value, key))
        .when(_is(value, _LONG_ADDRESS), _plain(value, "long address", HEX, key))
        .when(_is(value, _ADDRESS), _address(value, key))
        .when(_is(value, _DATE), _date(value, key))
        .when(_is(value, _ACCOUNT), _account(value, key))
        .when(_is(value, _SOCIAL), _social(value, key))
        .when(_is(value, _CARD), _card(value, key))
        .otherwise(_phone(value, key))
    )


def pseudonymized(text: Column, key: Column) -> Column:
    """``text`` with every personal value replaced by its pseudonym."""
    between = F.split(text, ANY, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]") & text.rlike(ANY), joined).otherwise(text)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Documents with the personal values in ``text`` replaced.

    Whoever has ``key`` can link and, by trying values, recover them, so it must
    be kept secret and stay the same over all documents to be linked. Texts
    without personal values, null and empty ones stay as they are, and so do all
    other columns and repeated rows.

    The key is read from a table of one row, so that query plans, and the event
    logs that hold them, don't show it.
    """
    stored = docs.sparkSession.createDataFrame([(key,)], "key string")
    held = "_" * (1 + max(map(len, docs.columns)))
    keyed = docs.withColumn(held, stored.scalar())
    return keyed.withColumn("text", pseudonymized(F.col("text"), F.col(held))).drop(held)
