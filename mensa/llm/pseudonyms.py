"""Format-preserving pseudonyms for personal data, as Spark expressions throughout.

A value is cut out of the text, permuted by a keyed Feistel network that maps its format onto
itself, and put back.  Equal values get equal pseudonyms in every document, different values
different ones, and without the key the values cannot be found from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 4
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: 1900 to 2099

#: Java patterns of the values, each tested alone once the text is cut.
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+)+"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w)|(?<!\w)\+\d{8,15}(?!\w)"
CARD = r"(?<![\w.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-])"
SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w.-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
_SECRET_NAME = r"(?i:password|passwd|token|secret|api_key) ?[=:]"
#: After "token:" or "secret:" prose may follow, so the value needs a quote, a digit or capitals within.
_NO_PROSE = r"(?!(?i:token|secret) ?: ?(?![\w/+-]{0,200}(?:\d|\w[A-Z]))\w)"
SECRET = rf"(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)|(?<!\w){_NO_PROSE}{_SECRET_NAME} ?\"?[\w/+-]{{8,200}}+\"?"


def _permuted(value: Column, key: Column, first: Column | int = 0) -> Column:
    """``value`` with its digits and ASCII letters from place ``first`` on permuted within their kind.

    In each round the characters at odd or even places are shifted by a keyed hash of the others.
    """

    def turn(text: Column, step: Column) -> Column:
        def moves(place: Column) -> Column:
            return (place >= first) & (place % 2 == step % 2)

        def shift(stream: Column) -> Column:
            return F.transform(
                F.split(text, ""),
                lambda char, i: F.when(moves(i), _shifted(char, _number(stream, i % 31 * 4, 4) + i)).otherwise(char),
            )

        others = F.transform(F.split(text, ""), lambda char, i: F.when(moves(i), _kind(char)).otherwise(char))
        stream = F.sha2(F.concat(key, F.lit("/"), step.cast("string"), F.lit("/"), F.array_join(others, "")), 512)
        return F.array_join(_bound(stream, shift), "")

    return F.aggregate(F.array(*map(F.lit, range(_ROUNDS))), value, turn)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _kind(char: Column) -> Column:
    return F.when(char.between("0", "9"), "0").when(char.between("a", "z"), "a").when(char.between("A", "Z"), "A").otherwise(char)


def _shifted(char: Column, by: Column) -> Column:
    def within(low: str, size: int) -> Column:
        return F.char((F.ascii(char) - ord(low) + by) % size + ord(low))

    return (
        F.when(char.between("0", "9"), within("0", 10))
        .when(char.between("a", "z"), within("a", 26))
        .when(char.between("A", "Z"), within("A", 26))
        .otherwise(char)
    )


def _number(digest: Column, start: Column | int, size: int) -> Column:
    """Hexadecimal digits of ``digest`` as a number."""
    start = F.lit(start) if isinstance(start, int) else start
    return F.conv(F.substr(digest, start + 1, F.lit(size)), 16, 10).cast("long")


def _two_part(left: Column, right: Column, sizes: tuple[int, int], key: Column) -> tuple[Column, Column]:
    """A permutation of the pairs below ``sizes``."""
    for step in range(_ROUNDS):
        if step % 2:
            right = (right + _number(F.sha2(F.concat(key, F.lit(f"/{step}/"), left.cast("string")), 256), 0, 12)) % sizes[1]
        else:
            left = (left + _number(F.sha2(F.concat(key, F.lit(f"/{step}/"), right.cast("string")), 256), 0, 12)) % sizes[0]
    return left, right


def _luhn_sum(digits: Column) -> Column:
    """Sum of the number's digits, every second from the right doubled, digits of 10 and more added up."""
    places = F.split(F.reverse(digits), "")
    worth = F.transform(
        places,
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(worth, F.lit(0), lambda total, x: total + x)


def _spelled(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own; what stands between them stays."""
    own = F.regexp_replace(value, r"\D", "")
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", ""))
    return F.when(
        F.length(own) == F.length(digits),
        F.array_join(
            F.transform(F.split(value, ""), lambda char, i: F.when(char.between("0", "9"), F.substr(digits, before(i), F.lit(1))).otherwise(char)),
            "",
        ),
    ).otherwise(value)


def _card(value: Column, key: Column) -> Column:
    """A valid card number of the same issuer digit and grouping; invalid numbers stay."""
    digits = F.regexp_replace(value, r"\D", "")
    body = _permuted(F.regexp_replace(digits, r"\d$", ""), key, 1)
    check = (F.lit(10) - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(_luhn_sum(digits) % 10 == 0, _spelled(value, F.concat(body, check.cast("string")))).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    """Another number in the same spelling; digits before the last ten, a country's code, stay."""
    digits = F.regexp_replace(value, r"\D", "")
    code = F.regexp_extract(digits, r"^(\d*?)\d{1,10}$", 1)
    national = F.substr(digits, F.length(code) + 1)
    return _spelled(value, F.concat(code, _permuted(national, key)))


def _address(value: Column, key: Column) -> Column:
    """Another IPv4 address; four numbers of which one is above 255 stay."""
    part = [F.split(value, r"\.")[i].cast("long") for i in range(4)]
    left, right = _two_part(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key)
    halves = [x for half in (left, right) for x in (F.floor(half / 256), half % 256)]
    return F.when(F.greatest(*part) < 256, F.concat_ws(".", *(h.cast("string") for h in halves))).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another day from 1900 to 2099; days that no calendar has stay."""
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    left, right = _two_part(F.floor(day / _DAYS[1]), day % _DAYS[1], _DAYS, key)
    moved = F.date_add(F.lit(_FIRST_DAY).cast("date"), (left * _DAYS[1] + right).cast("int"))
    return F.coalesce(F.date_format(moved, "yyyy-MM-dd"), value)


def _pseudonym(value: Column, secret: Column) -> Column:
    def key(kind: str) -> Column:
        return F.concat(secret, F.lit(f"/{kind}"))

    return (
        F.when(value.rlike(f"^(?:{EMAIL})$"), F.concat(_permuted(F.substring_index(value, "@", 1), key("email")), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^(?:{SECRET})$"), _permuted(value, key("secret"), F.when(value.startswith("AKIA"), 4).otherwise(F.length(F.regexp_extract(value, "^[A-Za-z_]+", 0)))))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key("address")))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key("date")))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _permuted(value, key("social")))
        .when(value.rlike(f"^(?:{CARD})$"), _card(value, key("card")))
        .otherwise(_phone(value, key("phone")))
    )


def pseudonymize(documents: DataFrame, secret: str, text_column: str = "text", length_column: str | None = "n_chars") -> DataFrame:
    """``documents`` with the personal data in ``text_column`` replaced by pseudonyms.

    Replaced are e-mail addresses (before the @), telephone and social security numbers, card
    numbers with a valid check digit, IPv4 addresses, ISO dates, and passwords, tokens and access
    keys, their names in any case.  One number gets one pseudonym however it is spelled, with or without
    separators or a country's code.  Everything else stays to the letter.  ``length_column`` is set to
    the new length where the text changed, if the table has it.  Null and empty texts stay as they
    are, as do all other columns and repeated rows.
    """
    text = F.col(f"`{text_column}`")
    found = "|".join((EMAIL, SECRET, PHONE, CARD, SOCIAL, ADDRESS, DATE))
    values = F.regexp_extract_all(text, F.lit(found), F.lit(0))
    pieces = F.split(text, found, -1)
    replaced = F.array_join(
        F.zip_with(
            pieces,
            F.transform(values, lambda v: _pseudonym(v, F.lit(secret))),
            lambda piece, value: F.concat(piece, F.coalesce(value, F.lit(""))),
        ),
        "",
    )
    changed = F.when(text.rlike("[0-9@]") | text.rlike(_SECRET_NAME), replaced).otherwise(text)
    result = documents.withColumn(text_column, changed)
    if length_column and length_column in documents.columns:
        result = result.withColumn(length_column, F.when(text.isNull(), F.col(f"`{length_column}`")).otherwise(F.length(text)).cast(documents.schema[length_column].dataType))
    return result
