"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, network addresses and dates are checked, then permuted
within their own format by a keyed Feistel network: a card number becomes another
valid card number, a date another date. The permutation is one to one, so equal
values stay equal across documents and different ones stay different. Mail
addresses and access keys, which have no number to permute, get keyed names of
the same kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Their product is the number of days from FIRST_DAY to the end of 2099.
DATE_SIDES = (17, 4297)
#: Digits at the end of a phone number that are permuted; country and first area digit stay.
PHONE_DIGITS = 9

MAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Year first, day first with full stops, and month or day first with slashes.
DATE = (r"(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])\.(?:0?[1-9]|1[0-2])\.(?:19|20)\d\d"
        r"|(?:0?[1-9]|[12]\d|3[01])/(?:0?[1-9]|[12]\d|3[01])/(?:19|20)\d\d)")
PHONE = r"(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}|[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.)\d{4}"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
ANY = rf"(?<![A-Za-z0-9])(?:{MAIL}|{ACCESS_KEY}|{PHONE}|{DATE}|{CARD}|{ADDRESS})(?![A-Za-z0-9])"
#: Texts without any of these hold nothing to replace; the search for them is much faster.
HINT = r"[@0-9]|AKIA"


def _drawn(key: str, *parts: Column) -> Column:
    """A number below 2**60 that only the key's holder can work out."""
    text = F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def permuted(number: Column, low: Column, high: Column, key: str, use: str) -> Column:
    """A keyed permutation of the whole numbers below ``low * high``."""
    low, high = low.cast("bigint"), high.cast("bigint")
    sides = F.struct(F.expr("0L").alias("a"), (number % high).alias("b"), low.alias("m"), high.alias("n"))
    sides = sides.withField("a", ((number - number % high) / high).cast("bigint"))

    def turn(s: Column, k: Column) -> Column:
        mixed = (s["a"] + _drawn(key, F.lit(use), k, s["b"]) % s["m"]) % s["m"]
        return F.struct(s["b"].alias("a"), mixed.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), sides, turn, lambda s: s["a"] * s["n"] + s["b"])


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _permuted_digits(digits: Column, key: str, use: str) -> Column:
    """A string of at most 18 digits as another one of the same length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    number = permuted(digits.cast("bigint"), F.round(F.pow(F.lit(10.0), half)), F.round(F.pow(F.lit(10.0), size - half)), key, use)
    return F.lpad(number.cast("string"), size, F.lit("0"))


def check_digit(digits: Column) -> Column:
    """The Luhn digit that belongs after ``digits``."""
    def worth(k: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        return F.when(k % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), worth), F.lit(0), lambda a, x: a + x)
    return ((10 - total % 10) % 10).cast("string")


def _refilled(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced in turn; everything between them stays."""
    def at(k: Column) -> Column:
        char = F.substr(found, k, F.lit(1))
        return F.when(char.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(found, F.lit(1), k))), F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), at), "")


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    middle = F.substr(digits, F.lit(2), F.length(digits) - 2)
    new = F.concat(F.left(digits, F.lit(1)), _permuted_digits(middle, key, "card"))
    valid = check_digit(body) == F.right(digits, F.lit(1))
    return F.when(valid, _refilled(found, F.concat(new, check_digit(new)))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    kept = F.length(digits) - PHONE_DIGITS
    return _refilled(found, F.concat(F.substr(digits, F.lit(1), kept), _permuted_digits(F.right(digits, F.lit(PHONE_DIGITS)), key, "phone")))


def _address(found: Column, key: str) -> Column:
    number = F.aggregate(F.split(found, r"\."), F.lit(0).cast("bigint"), lambda a, x: a * 256 + x.cast("bigint"))
    parts = F.transform(F.array(permuted(number, F.lit(65536), F.lit(65536), key, "address")), lambda n: F.concat_ws(
        ".", *[(F.shiftrightunsigned(n, s) % 256).cast("string") for s in (24, 16, 8, 0)]))
    return parts[0]


def _date(found: Column, key: str) -> Column:
    """Another date written alike. With slashes the month comes first, unless only the other reading is a date."""
    def read(form: str) -> Column:
        return F.try_to_timestamp(found, F.lit(form)).cast("date")

    def moved(date: Column) -> Column:
        day = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("bigint")
        return F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day, *[F.lit(n) for n in DATE_SIDES], key, "date").cast("int"))

    def written(date: Column, full: str, short: str) -> Column:
        return F.when(F.length(found) == 10, F.date_format(date, full)).otherwise(F.date_format(date, short))

    # A day above 12 leads to another such day, or the result could be read with the month first and equal another date's.
    day_first = F.aggregate(F.sequence(F.lit(1), F.lit(40)), moved(read("d/M/yyyy")), lambda d, _: F.when(F.day(d) > 12, d).otherwise(moved(d)))
    new = (F.when(F.contains(found, F.lit("-")), moved(read("yyyy-MM-dd")).cast("string"))
           .when(F.contains(found, F.lit(".")), written(moved(read("d.M.yyyy")), "dd.MM.yyyy", "d.M.yyyy"))
           .when(read("M/d/yyyy").isNotNull(), written(moved(read("M/d/yyyy")), "MM/dd/yyyy", "M/d/yyyy"))
           .when(read("d/M/yyyy").isNotNull(), written(day_first, "dd/MM/yyyy", "d/M/yyyy")))
    return F.coalesce(new, found)


def _named(found: Column, key: str) -> Column:
    """A mail address or an access key of the same kind, made from a keyed hash."""
    code = F.sha2(F.concat(F.lit(key), F.lower(found)), 256)
    letters = F.translate(F.substring(code, 1, 12), "0123456789", "ghijklmnop")
    return (F.when(F.contains(found, F.lit("@")), F.concat(letters, F.lit("@mail.invalid")))
            .otherwise(F.concat(F.lit("AKIA"), F.upper(F.substring(code, 1, 16)))))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every mail address, access key, phone, card, date and network address replaced."""
    def new(found: Column) -> Column:
        return (F.when(found.rlike(f"^(?:{MAIL}|{ACCESS_KEY})$"), _named(found, key)).when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
                .when(found.rlike(f"^{DATE}$"), _date(found, key)).when(found.rlike(f"^{ADDRESS}$"), _address(found, key))
                .otherwise(_card(found, key)))

    between, found = F.split(text, ANY), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    parts = F.zip_with(between, F.transform(found, new), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return F.when(text.rlike(HINT), F.array_join(parts, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_found``, how many values were looked at.

    The same ``key`` gives the same pseudonyms in every run. Numbers that fail their
    check (a card's last digit, a 30th of February) stay as they are. Null texts stay
    null with 0 found; all other columns are kept.
    """
    found = F.when(F.col("text").rlike(HINT), F.regexp_count("text", F.lit(ANY))).otherwise(0).cast("bigint")
    return docs.withColumns({"n_found": found, "text": pseudonymised(F.col("text"), key)})
