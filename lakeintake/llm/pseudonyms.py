"""Keyed, format-preserving pseudonyms for personal data in texts.

A Feistel network permutes the values of one format among themselves: a card number becomes another valid
card number, a date another date. One value has one pseudonym under a key, so mentions of the same person
stay linked across documents, and whoever holds the key can undo it. Numbers that fail their check (a
card's check digit, an address part above 255, a 31st of February) are not personal data and stay.
A card or phone number has one pseudonym however its digits are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.columns import free_name

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
# First and last letter of alphabets whose letters have successive code points.
RANGES = "àö øþ ÀÖ ØÞ Āſ Ḁỿ αω ΑΡ άώ ая АЯ ѐџ ЀЏ աֆ ԱՖ აჰ את ءغ في अह กฮ ぁゖ ァヺ 一龥 가힣"
OTHER_LETTERS = tuple(range(ord(first), ord(last) + 1) for first, last in RANGES.split())
ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days reach to the end of 2099

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"  # scripts in which an address can follow a word directly
NAMES = (rf"[-\p{{L}}\p{{M}}\p{{N}}._%+&&[^{UNSPACED}]]", rf"[-{UNSPACED}\p{{N}}._%+]")
HOST = r"(?:[\p{L}\p{M}\p{N}-]{1,63}\.){1,126}\p{L}{2,63}"  # a host name has at most 253 characters
EMAIL = rf"(?:{'|'.join(f'(?<!{name}){name}++' for name in NAMES)})@{HOST}"
SECRET = r"(?<![0-9A-Za-z])[0-9a-f]{32,64}(?![0-9A-Za-z])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\d|\.\d)"
YEAR = r"(?:19|20)\d\d"
YEAR_LAST = "|".join(rf"\d\d?{mark}\d\d?{mark}{YEAR}" for mark in (r"\.", "/", "-"))
DATE = rf"(?<!\d)(?:{YEAR}-\d\d-\d\d|{YEAR_LAST})(?!\d)"
GAP = r"[ .()/-]{0,3}"
DIGITS_AFTER_CODE = {"[17]": "10", "3[34]": "9", "44": "10", r"\d{1,3}": "7,12"}  # the last: all other countries
ABROAD = "|".join(rf"{code}(?: ?\(0\))?(?:{GAP}\d){{{n}}}(?!\d)" for code, n in DIGITS_AFTER_CODE.items())
AT_HOME = "|".join(
    (
        r"\([2-9]\d\d\) ?[2-9]\d\d[ .-]?\d{4}",
        r"[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",
        r"0[1-9](?:[ .-]?\d\d){4}",
        r"\(?0[1-9]\d{1,4}\)?[ /-]?\d{3,8}(?<=\d{6})",
        r"\(?0[1-9]\d{1,4}\)?[ /-]\d{3,4}[ -]\d{3,4}",
        r"[6-9]\d\d(?: \d{3} \d{3}| \d\d \d\d \d\d)",
    )
)
PHONE = rf"\+(?:{ABROAD})|(?<!\d)(?<!\d[.,])(?:{AT_HOME})(?!\d|[.,]\d)"
FOURS = r"\d{4}(?:[ -]\d{4}){3,}(?:[ -]\d{1,3})?"  # may hold other numbers beside a card
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
CARD = rf"(?<!\d)(?:{FOURS}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}}|\d{{4}}(?:[ -]\d{{3}}){{3}}|\d{{13,19}})(?!\d)"
FOUND = "|".join((EMAIL, SECRET, ADDRESS, DATE, CARD, PHONE))


def _digest(key: str, turn: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), other.cast("string")), 256)


def _number(digest: Column, start: Column | int, length: int) -> Column:
    return F.conv(F.substr(digest, F.lit(start) if isinstance(start, int) else start, F.lit(length)), 16, 10).cast("bigint")


def _character(code: Column) -> Column:
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def _shifted(half: Column, digest: Column, alphabets: tuple[str | range, ...]) -> Column:
    """Moves every character within its own alphabet, a string or a range of code points; others stay."""

    def move(char: Column, i: Column) -> Column:
        by, moved = _number(digest, i % 16 * 4 + 1, 4), char
        for alphabet in reversed(alphabets):
            if isinstance(alphabet, range):
                at = F.ascii(char) - alphabet.start
                inside, to = at.between(0, len(alphabet) - 1), _character((at + by) % len(alphabet) + alphabet.start)
            else:
                at = F.instr(F.lit(alphabet), char)
                inside = (at > 0) & (char != "")
                to = F.substr(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))
            moved = F.when(inside, to).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permuted_text(value: Column, key: str, alphabets: tuple[str | range, ...]) -> Column:
    """Permutes strings of one length and layout; each half is shifted by a digest of the other."""
    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(
        F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1, F.length(value)).alias("b")
    )

    def turn(x: Column, r: Column) -> Column:
        return F.struct(x["b"].alias("a"), _shifted(x["a"], _digest(key, r, x["b"]), alphabets).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda x: F.concat(x["a"], x["b"]))


def permuted_number(value: Column, key: str, sizes: tuple[int, int]) -> Column:
    """Permutes the integers below the product of ``sizes``."""
    first, second = sizes
    start = F.struct(F.floor(value / second).cast("bigint").alias("a"), (value % second).cast("bigint").alias("b"))

    def turn(x: Column, r: Column) -> Column:
        size = F.when(r % 2 == 1, first).otherwise(second)
        moved = (x["a"] + _number(_digest(key, r, x["b"]), 1, 12)) % size
        return F.struct(x["b"].alias("a"), moved.cast("bigint").alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: x["a"] * second + x["b"])


def luhn_sum(number: Column) -> Column:
    """Sum of a number's digits with every second one from the right doubled; other characters are skipped."""
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def worth(digit: Column, i: Column) -> Column:
        double = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(double - F.when(double > 9, 9).otherwise(0))

    return F.aggregate(F.transform(digits, worth), F.lit(0), lambda total, x: total + x)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _respelled(value: Column, digits: Column) -> Column:
    """``value`` with other digits; what stands between them stays."""
    between = F.split(value, r"\d", -1)
    return F.array_join(F.zip_with(between, F.split(digits, ""), lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))), "")


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key, (DIGITS,))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(luhn_sum(value) % 10 == 0, _respelled(value, F.concat(body, check.cast("string")))).otherwise(value)


def _cards(value: Column, key: str) -> Column:
    """Replaces each valid card of four groups in a row of groups, or else the whole row if it is one card.

    Groups have an even number of digits, so the sum of a card is that of its groups. The row is cut into them
    once: the work grows with its length, not faster, where it fills a whole text.
    """

    def four_from(groups: Column, at: Column) -> Column:
        return F.concat(*(F.get(groups, at + i) for i in range(4)))

    def between(groups: Column, start: Column, end: Column) -> Column:
        places = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<int>"))
        return F.array_join(F.transform(places, lambda at: F.get(groups, at)), "")

    def replaced(row: Column) -> Column:
        groups, sums = row["groups"], row["sums"]

        def step(x: Column, at: Column) -> Column:
            valid = (at >= x["free"]) & (sum(F.get(sums, at + i) for i in range(4)) % 10 == 0)
            starts = F.when(valid, F.array_append(x["starts"], at)).otherwise(x["starts"])
            return F.struct(starts.alias("starts"), F.when(valid, at + 4).otherwise(x["free"]).alias("free"))

        def finished(x: Column) -> Column:
            def with_text_before(start: Column, i: Column) -> Column:
                end = F.when(i > 0, F.get(x["starts"], i - 1) + 4).otherwise(0)
                return F.concat(between(groups, end, start), _card(four_from(groups, start), key))

            rest = between(groups, x["free"], F.size(groups))
            return F.concat(F.array_join(F.transform(x["starts"], with_text_before), ""), rest)

        start = F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("free"))
        return F.aggregate(F.sequence(F.lit(0), F.size(groups) - 1), start, step, finished)

    groups = F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))
    sums = F.transform(groups, lambda group: F.when(F.length(_digits(group)) == 4, luhn_sum(group)))
    new = F.get(F.transform(F.array(F.struct(groups.alias("groups"), sums.alias("sums"))), replaced), 0)
    return F.when((F.length(value) > 23) | (luhn_sum(value) % 10 != 0) | (new != value), new).otherwise(_card(value, key))


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    number = sum(part[i].cast("bigint") * 256 ** (3 - i) for i in range(4))
    new = permuted_number(number, key, (65536, 65536))
    return F.concat_ws(".", *(F.shiftright(new, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0)))


def _date(value: Column, key: str) -> Column:
    """Keeps the order of day, month and year; with slashes or hyphens the month is first if it can be.

    If it cannot be, the new day is above 12 as well, so that it reads in the same order.
    """
    first = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        return permuted_number(day, key, DAYS)

    def date(day: Column) -> Column:
        return F.date_add(first, day.cast("int"))

    def number(layout: str) -> Column:
        return F.datediff(F.try_to_date(value, layout), first).cast("bigint")

    def late(day: Column) -> Column:
        again = F.sequence(F.lit(1), F.lit(40))
        return F.aggregate(again, moved(day), lambda x, _: F.when(F.dayofmonth(date(x)) > 12, x).otherwise(moved(x)))

    new = F.when(value.rlike(r"^\d{4}"), F.date_format(date(moved(number("yyyy-MM-dd"))), "yyyy-MM-dd"))
    new = new.when(F.contains(value, F.lit(".")), F.date_format(date(moved(number("d.M.yyyy"))), "dd.MM.yyyy"))
    for mark in "/-":
        month_first, day_first = number(f"M{mark}d{mark}yyyy"), number(f"d{mark}M{mark}yyyy")
        here = F.contains(value, F.lit(mark))
        new = new.when(here & month_first.isNotNull(), F.date_format(date(moved(month_first)), f"MM{mark}dd{mark}yyyy"))
        new = new.when(here, F.date_format(date(late(day_first)), f"dd{mark}MM{mark}yyyy"))
    return F.coalesce(new, value)


def _phone(value: Column, key: str) -> Column:
    """Keeps the country code, or the zero that a national number starts with."""
    code = F.regexp_extract(value, rf"^(?:\+(?:{COUNTRY})(?: ?\(0\))?|\(?0)", 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _respelled(rest, permuted_text(_digits(rest), key, (DIGITS,))))


def _email(value: Column, key: str) -> Column:
    """Keeps the domain."""
    name = F.substring_index(value, "@", 1)
    host = F.substr(value, F.length(name) + 1, F.length(value))
    return F.concat(permuted_text(name, key, (DIGITS, LOWER, UPPER, *OTHER_LETTERS)), host)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that FOUND matches."""
    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(F.startswith(value, F.lit("+")), _phone(value, key))
        .when(whole(FOURS), _cards(value, key))
        .when(whole(CARD), _card(value, key))
        .when(whole(SECRET), permuted_text(value, key, (HEX,)))
        .otherwise(_phone(value, key))
    )


def pseudonymized(docs: DataFrame, text: str, key: str, count: str | None = None) -> DataFrame:
    """Replaces personal data in ``text``; null texts stay null and all other columns are kept.

    ``count`` names an added column with the number of values that were replaced.
    """
    old, new = free_name(docs, "found"), free_name(docs, "replaced")
    found = docs.withColumn(old, F.regexp_extract_all(F.col(text), F.lit(FOUND), F.lit(0)))
    found = found.withColumn(new, F.transform(old, lambda value: pseudonym(value, key)))
    between = F.split(F.col(text), FOUND, -1)
    joined = F.zip_with(between, new, lambda before, value: F.concat(before, F.coalesce(value, F.lit(""))))
    found = found.withColumn(text, F.when(F.size(old) > 0, F.array_join(joined, "")).otherwise(F.col(text)))
    if count:
        changed = F.size(F.filter(F.arrays_zip(F.col(old).alias("old"), F.col(new).alias("new")), lambda x: x["old"] != x["new"]))
        found = found.withColumn(count, F.coalesce(F.greatest(changed, F.lit(0)), F.lit(0)))
    return found.drop(old, new)
