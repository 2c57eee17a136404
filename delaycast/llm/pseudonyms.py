"""Format-preserving pseudonyms for personal data in text.

Numbers and dates that pass their format's checks are permuted within that
format by a keyed Feistel network, so a value keeps its look, its length and its
check digits, and equal values stay linked across documents. Only built-in
column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: No pattern may start or end inside a longer word or number; a clock time may follow a date.
BEFORE, AFTER = r"(?<![\w.@+])(?<![\d.@+-]-)", r"(?:(?=T\d\d:\d\d)|(?![\w@]|[.-]\w))"
PATTERNS = {
    "date": r"(?:19|20)\d\d-\d\d-\d\d|\d\d?[./]\d\d?[./](?:19|20)\d\d",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "address": r"\d{1,3}(?:\.\d{1,3}){3}",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z][A-Z\d]{3})?(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "email": r"[\p{L}\p{N}_%][\p{L}\p{M}\p{N}_.%+-]*+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "secret": r"AKIA[A-Z0-9]{16}|(?=[A-Fa-f]*\d)(?=\d*[A-Fa-f])[0-9A-Fa-f]{16,64}",
}
ANY = f"{BEFORE}(?:{'|'.join(PATTERNS.values())}){AFTER}"
#: A cheap sign that a text may hold personal data.
HINT = r"\d[ .)/-]?\d|@|AKIA|[0-9A-Fa-f]{16}"


def _word(key: str, label: str, value: Column) -> Column:
    """The first 60 bits of a keyed digest."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}|{label}|"), value), 256), 1, 15), 16, 10).cast("long")


def permuted(value: Column, left: int | Column, right: int | Column, key: str, label: str) -> Column:
    """Keyed permutation of the whole numbers below ``left * right`` (a Feistel network over mixed radixes)."""
    left, right = (F.lit(x).cast("long") if isinstance(x, int) else x for x in (left, right))

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        even = i % 2 == 0
        shift = _word(key, label, F.concat_ws("|", i, F.when(even, b).otherwise(a)))
        return F.struct(F.when(even, (a + shift) % left).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + shift) % right).alias("b"))

    start = F.struct(((value - value % right) / right).cast("long").alias("a"), (value % right).alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _permuted_digits(digits: Column, key: str, label: str) -> Column:
    """Permutes up to 18 decimal digits, leading zeros included."""
    size = F.length(digits)
    right = F.pow(F.lit(10), F.floor(size / 2)).cast("long")
    left = F.pow(F.lit(10), size - F.floor(size / 2)).cast("long")
    return F.lpad(permuted(digits.try_cast("long"), left, right, key, label).cast("string"), size, "0")


def _filled(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced one by one."""
    step = lambda s, c: F.when(c.rlike(r"\d"), F.struct(F.concat(s["text"], F.substr(digits, s["at"], F.lit(1))).alias("text"), (s["at"] + 1).alias("at"))) \
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at")))
    return F.aggregate(F.split(template, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), step, lambda s: s["text"])


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number that ends with its check digit."""
    turned = F.reverse(digits)
    return F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.when(i % 2 == 1, F.substr(turned, i, F.lit(1)).cast("int"))
        .otherwise((F.substr(turned, i, F.lit(1)).cast("int") * 2 - 1) % 9 + 1))


def _card(value: Column, key: str) -> Column:
    """A card number keeps its first digit; the check digit is computed anew."""
    digits = _digits(value)
    size = F.length(digits)
    body = F.concat(F.substring(digits, 1, 1), _permuted_digits(F.substr(digits, F.lit(2), size - 2), key, "card"))
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return F.when(size.between(13, 19) & (luhn_sum(digits) % 10 == 0), _filled(value, F.concat(body, check.cast("string"))))


def _phone(value: Column, key: str) -> Column:
    """A telephone number keeps its country code and, in North America, valid area and exchange codes."""
    country = F.regexp_extract(value, r"^\+(\d{1,3}?)(?=[ .(-]|\d{8})", 1)
    digits = F.substr(_digits(value), F.length(country) + 1)
    american = (F.length(digits) == 10) & country.isin("", "1") & digits.rlike(r"^[2-9]\d\d[2-9]")
    number = digits.cast("long")
    area, line = (number / 10_000_000).cast("long") - 200, number % 10_000_000 - 2_000_000
    moved = permuted(area * 8_000_000 + line, 800, 8_000_000, key, "phone")
    kept = ((moved / 8_000_000).cast("long") + 200) * 10_000_000 + moved % 8_000_000 + 2_000_000
    changed = F.when(american, kept.cast("string")).otherwise(_permuted_digits(digits, key, "phone"))
    return F.when(F.length(digits).between(6, 14), _filled(value, F.concat(country, changed)))


def _address(value: Column, key: str) -> Column:
    """An IPv4 address stays a unicast address."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = ((parts[0] - 1) * 256 + parts[1]) * 65536 + parts[2] * 256 + parts[3]
    moved = permuted(number, 223 * 256, 65536, key, "address")
    out = F.concat_ws(".", F.shiftright(moved, 24) + 1, F.shiftright(moved, 16) % 256, F.shiftright(moved, 8) % 256, moved % 256)
    return F.when(parts[0].between(1, 223) & F.forall(parts, lambda p: p < 256), out)


def _ssn(value: Column, key: str) -> Column:
    """A social security number keeps to the areas, groups and serials that are issued."""
    area, group, serial = (F.substring(value, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    place = area - 1 - (area > 666).cast("long")
    moved = permuted(place * 989_901 + (group - 1) * 9_999 + serial - 1, 898, 989_901, key, "ssn")
    place = (moved / 989_901).cast("long") + 1
    place, rest = place + (place >= 666).cast("long"), moved % 989_901
    out = F.format_string("%03d-%02d-%04d", place, (rest / 9_999).cast("long") + 1, rest % 9_999 + 1)
    return F.when(area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), out)


def _iban(value: Column, key: str) -> Column:
    """An account number keeps its country and bank; its check digits are computed anew."""
    plain = F.regexp_replace(value, " ", "")
    size = F.length(plain)
    # Letters count as two digits, from 10 for A on.
    numbers = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c: F.when(c.rlike("[A-Z]"), (F.ascii(c) - 55).cast("string")).otherwise(c)), "")
    rest = lambda account: numbers(F.concat(account, F.substring(plain, 1, 2))).try_cast("decimal(38,0)") % 97
    account = F.substr(plain, F.lit(5), size - 4)
    body = F.concat(F.substr(account, F.lit(1), size - 14), _permuted_digits(F.substr(account, size - 13), key, "iban"))
    check = F.lpad((98 - (rest(body) * 100) % 97).cast("int").cast("string"), 2, "0")
    valid = (rest(account) * 100 + F.substring(plain, 3, 2).cast("int")) % 97 == 1
    return F.when(size.between(15, 32) & valid, F.concat(F.substring(value, 1, 2), _filled(F.substr(value, F.lit(3)), _digits(F.concat(check, body)))))


def _date(value: Column, key: str) -> Column:
    """A calendar date moves within its century; every way of writing it stays linked to the same day."""
    iso = value.rlike("^....-")
    first, second = (F.regexp_extract(value, r"^(\d+)[./](\d+)", i).cast("int") for i in (1, 2))
    # Dotted dates start with the day; slashed ones with the month unless only the other order is a date.
    day_first = F.contains(value, F.lit(".")) | (first > 12)
    year = F.when(iso, F.substring(value, 1, 4)).otherwise(F.substring(value, -4, 4)).cast("int")
    month = F.when(iso, F.substring(value, 6, 2).cast("int")).when(day_first, second).otherwise(first)
    day = F.when(iso, F.substring(value, 9, 2).cast("int")).when(day_first, first).otherwise(second)
    date = F.to_date(F.try_to_timestamp(F.format_string("%04d-%02d-%02d", year, month, day), F.lit("yyyy-MM-dd")))
    old = year < 2000
    start = F.when(old, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
    # 36524 = 92 * 397 days in the twentieth century, 36525 = 75 * 487 in the next.
    moved = permuted(F.datediff(date, start).cast("long"), F.when(old, 92).otherwise(75).cast("long"), F.when(old, 397).otherwise(487).cast("long"), key, "date")
    new = F.date_add(start, moved.cast("int"))
    mark = F.regexp_extract(value, r"[./]", 0)
    y, m, d = (F.date_format(new, f) for f in ("yyyy", "MM", "dd"))
    return F.when(iso, F.concat(y, F.lit("-"), m, F.lit("-"), d)).when(day_first, F.concat(d, mark, m, mark, y)).otherwise(F.concat(m, mark, d, mark, y))


def _email(value: Column, key: str) -> Column:
    """A mail address keeps its domain; the person's part becomes a keyed digest."""
    at = F.instr(value, "@")
    return F.concat(F.lit("u"), F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), 1, 12), F.substr(value, at))


def _secret(value: Column, key: str) -> Column:
    """A credential becomes a keyed digest of the same length and alphabet; a hexadecimal one stays linked in either case."""
    access_key = value.startswith("AKIA")
    code = F.sha2(F.concat(F.lit(f"{key}|secret|"), F.when(access_key, value).otherwise(F.lower(value))), 256)
    token = F.substr(code, F.lit(1), F.length(value))
    return F.when(access_key, F.concat(F.lit("AKIA"), F.upper(F.substring(code, 1, 16)))).when(value == F.upper(value), F.upper(token)).otherwise(token)


MAKERS = {"date": _date, "ssn": _ssn, "card": _card, "address": _address, "phone": _phone, "iban": _iban, "email": _email, "secret": _secret}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its format's checks stays as it is."""
    out = F.when(F.lit(False), value)
    for kind, pattern in PATTERNS.items():
        out = out.when(value.rlike(f"^(?:{pattern})$"), MAKERS[kind](value, key))
    return F.coalesce(out, value)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and rows stay.

    Card, account, telephone and social security numbers, IPv4 addresses, dates
    from 1900 to 2099, mail addresses and credentials (long hexadecimal tokens, access
    key ids) are replaced. NULL and empty texts stay as
    they are, and so does text without personal data.
    """
    text = F.col(text_col)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, ANY, -1)
    woven = F.array_join(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return docs.withColumn(text_col, F.when(text.rlike(HINT), woven).otherwise(text))
