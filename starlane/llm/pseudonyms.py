"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Candidates are found by shape and then validated (a card number must pass its
check digit, an account number its remainder, a date must exist), so other digit
strings stay as they are.  A valid value is permuted by a keyed Feistel network
within its own format: digits stay digits, separators stay in place, check digits
are computed anew.  The permutation depends on the key and the value alone, so
equal values get equal pseudonyms in every document and run, different values
different ones, and records stay linkable without the original.

Everything is a column expression over one row: no shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.llm.text import LOWER, UPPER
from starlane.session import read_table

ROUNDS = 8
DIGITS = "0123456789"

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
DOTTED_DATE = r"(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?![0-9]|\.[0-9])"
SLASHED_DATE = r"(?<![0-9/])[0-9]{2}/[0-9]{2}/[0-9]{4}(?![0-9/])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = (r"(?<![0-9A-Za-z+])\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9A-Za-z])"
         r"|(?<![0-9A-Za-z+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z]|[.-][0-9])")
#: Country codes of telephone numbers; none is the beginning of another, so they need no separator.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: Countries by the length of their account numbers.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
ACCOUNT = "(?<![A-Za-z0-9])(?:" + "|".join(
    rf"(?:{names})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, names in ACCOUNT_LENGTHS.items()) + ")(?![A-Za-z0-9])"
#: Runs of groups that can hold card and account numbers beside other groups; they stop where another value begins.
OTHERS = "|".join([EMAIL, ACCOUNT, IPV4, ISO_DATE, DOTTED_DATE, SLASHED_DATE, SOCIAL, PHONE])
ACCOUNT_RUN = (rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?:(?: (?!{OTHERS}))?[A-Z0-9]{{4}}){{2,7}}"
               rf"(?:(?: (?!{OTHERS}))?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])")
DIGIT_GROUP = r"[0-9]++(?![A-Za-z]|\.[0-9])"
DIGIT_RUN = (rf"(?<![0-9A-Za-z.-])(?=[0-9](?:[ -]?[0-9]){{12}}){DIGIT_GROUP}"
             rf"(?:[ -](?!{OTHERS}){DIGIT_GROUP})*+")
SHAPES = [EMAIL, ACCOUNT, ACCOUNT_RUN, IPV4, ISO_DATE, DOTTED_DATE, SLASHED_DATE, SOCIAL, PHONE, DIGIT_RUN]
#: Card numbers as most are printed, by issuers whose numbers all have that length.
USUAL_CARD = (r"^(?:(?:4[0-9]|5[1-5]|2[2-7]|35|6[045])[0-9]{2}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
              r"|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})$")
#: Other card numbers beside further digits: undivided, in fours, or an issuer's first digits and groups of three or more.
OTHER_CARD = (r"^(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
              r"|(?=[0-9](?:[ -]?[0-9]){12,18}$)(?:2[2-7]|[3-6][0-9])[0-9]+(?:[ -][0-9]{3,})*)$")
#: Every shape holds an at sign, or two digits within three characters.
HINT = r"@|[0-9][^A-Za-z]?[^A-Za-z]?[0-9]"

#: 1925-01-01 as a day number; a century from there has 36,525 = 75 * 487 days.
FIRST_DAY, DAYS_A, DAYS_B = -16436, 75, 487


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _exactly(value: Column, shape: str) -> Column:
    return value.rlike(f"^(?:{shape})$")


def _stream(key: str, kind: str, step: Column, value: Column) -> Column:
    """The round function: 64 hexadecimal digits that depend on the key, round and half."""
    return F.sha2(F.concat(F.lit(f"{key}\x1f{kind}\x1f"), step.cast("string"), F.lit("\x1f"),
                           value.cast("string")), 256)


def _shifted(text: Column, stream: Column) -> Column:
    """Move each letter or digit on within its own alphabet, by the stream's numbers."""
    return _let(stream, lambda numbers: _shifted_by(text, numbers))


def _shifted_by(text: Column, stream: Column) -> Column:
    def moved(i: Column) -> Column:
        char = F.substring(text, i, F.lit(1))
        step = F.conv(F.substring(stream, F.pmod(i * 4, F.lit(60)) + 1, F.lit(4)), 16, 10).cast("int")
        out = char
        for letters in (DIGITS, LOWER, UPPER):
            at = F.instr(F.lit(letters), char) - 1
            out = F.when((at >= 0) & (char != ""), F.substring(
                F.lit(letters), F.pmod(at + step, F.lit(len(letters))) + 1, F.lit(1))).otherwise(out)
        return out
    return F.when(F.length(text) > 0, F.array_join(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), moved), "")).otherwise("")


def permute_text(value: Column, key: str, kind: str) -> Column:
    """Keyed permutation of strings that keeps length, letter case and where digits stand."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.length(value)).alias("b"))
    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda acc, step: F.when(
        step % 2 == 1,
        F.struct(acc["a"].alias("a"), _shifted(acc["b"], _stream(key, kind, step, acc["a"])).alias("b"))).otherwise(
        F.struct(_shifted(acc["a"], _stream(key, kind, step, acc["b"])).alias("a"), acc["b"].alias("b"))))
    return _let(mixed, lambda end: F.concat(end["a"], end["b"]))


def permute_pair(a: Column, b: Column, size_a: int, size_b: int, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs (a, b) with 0 <= a < size_a and 0 <= b < size_b."""
    def number(step: Column, half: Column) -> Column:
        return F.conv(F.substring(_stream(key, kind, step, half), 1, 15), 16, 10).cast("long")
    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda acc, step: F.when(
        step % 2 == 1,
        F.struct(acc["a"].alias("a"), F.pmod(acc["b"] + number(step, acc["a"]), F.lit(size_b)).alias("b"))).otherwise(
        F.struct(F.pmod(acc["a"] + number(step, acc["b"]), F.lit(size_a)).alias("a"), acc["b"].alias("b"))))


def _refill(shape: Column, chars: Column) -> Column:
    """Put ``chars`` one by one where ``shape`` has letters or digits; keep its separators."""
    return _let(chars, lambda new: _filled(shape, new))


def _filled(shape: Column, chars: Column) -> Column:
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(F.split(shape, ""), start, lambda acc, c: F.when(
        c.rlike("[A-Za-z0-9]"),
        F.struct(F.concat(acc["out"], F.substring(chars, acc["next"], F.lit(1))).alias("out"),
                 (acc["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(acc["out"], c).alias("out"), acc["next"].alias("next"))))["out"]


def _check_sum(digits: Column) -> Column:
    """Weighted digit sum in which every second digit from the right, the last included, is doubled."""
    return F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("s"), F.lit(2).alias("w")),
                       lambda acc, c: F.struct(
                           (acc["s"] + F.when(c == "", 0).otherwise(
                               (F.coalesce(c.try_cast("int"), F.lit(0)) * acc["w"] / 10).cast("int")
                               + (F.coalesce(c.try_cast("int"), F.lit(0)) * acc["w"]) % 10)).alias("s"),
                           (3 - acc["w"]).alias("w")))["s"]


def _check_digit(digits: Column) -> Column:
    return F.pmod(-_check_sum(digits), F.lit(10)).cast("string")


def _remainder97(account: Column) -> Column:
    """An account number's remainder: letters count as 10 to 35."""
    return F.aggregate(F.split(account, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(
        F.when(c.rlike("[0-9]"), (acc * 10 + F.coalesce(c.try_cast("int"), F.lit(0))) % 97)
        .otherwise((acc * 100 + F.instr(F.lit(UPPER), c) + 9) % 97)))




def _moved_date(date: Column, key: str) -> Column:
    """Another day of the same century (counted from 1925)."""
    day = F.unix_date(date) - FIRST_DAY
    century = F.floor(day / (DAYS_A * DAYS_B)).cast("int")
    inside = day - century * DAYS_A * DAYS_B
    pair = permute_pair(F.floor(inside / DAYS_B), inside % DAYS_B, DAYS_A, DAYS_B, key, "date")
    return _let(pair, lambda new: F.date_from_unix_date(
        (century * DAYS_A * DAYS_B + new["a"] * DAYS_B + new["b"] + FIRST_DAY).cast("int")))


def _plain(value: Column) -> Column:
    return F.regexp_replace(value, "[^A-Za-z0-9]", "")


def _is_card(value: Column) -> Column:
    plain = _plain(value)
    body = F.substring(plain, F.lit(1), F.length(plain) - 1)
    return (_check_digit(body) == F.right(plain, F.lit(1))) & ~plain.rlike("^0+$")


def _is_account(value: Column) -> Column:
    plain = _plain(value)
    return plain.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{8,31}$") & (
        _remainder97(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))) == 1)


def _new_number(value: Column, key: str) -> Column:
    """The pseudonym of a valid card or account number."""
    plain = _plain(value)
    body = F.substring(plain, F.lit(1), F.length(plain) - 1)
    card = _let(permute_text(body, key, "card"), lambda new: _refill(value, F.concat(new, _check_digit(new))))
    country, rest = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def checks(new: Column) -> Column:
        return F.lpad((98 - _remainder97(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")

    account = _let(permute_text(rest, key, "account"),
                   lambda new: _refill(value, F.concat(country, checks(new), new)))
    return F.when(value.rlike("^[A-Z]"), account).otherwise(card)


def _numbers(run: Column, key: str) -> Column:
    """Replace the valid card and account numbers among the groups of a run: (text, how many)."""
    return _let(F.regexp_extract_all(run, F.lit("[A-Z0-9]+[ -]?"), F.lit(0)), lambda groups: _let(
        _sure_sizes(groups), lambda sure: _let(
            _sizes(run, groups, sure), lambda sizes: _replaced(groups, sizes, key))))


def _span(groups: Column, start: Column, size: Column) -> Column:
    return F.regexp_replace(F.array_join(F.slice(groups, start, size), ""), "[ -]$", "")


def _first_size(groups: Column, start: Column, sizes: range | tuple[int, ...],
                valid: Callable[[Column, Column], Column]) -> Column:
    """The first of ``sizes`` for which that many groups from ``start`` on are valid, or null."""
    return F.get(F.filter(F.array(*[F.lit(n) for n in sizes]), lambda n: (
        start + n - 1 <= F.size(groups)) & valid(_span(groups, start, n), n)), F.lit(0))


def _sure_sizes(groups: Column) -> Column:
    """For each group, how many groups an account number or a usual card number takes from there on, or 0."""
    return F.transform(F.sequence(F.lit(1), F.size(groups)), lambda i: F.coalesce(
        F.when(F.get(groups, i - 1).rlike("^[A-Z]{2}[0-9]{2}"),
               _first_size(groups, i, range(9, 0, -1), lambda span, n: _is_account(span))),
        _first_size(groups, i, (4, 3, 1), lambda span, n: span.rlike(USUAL_CARD) & _is_card(span)), F.lit(0)))


def _sizes(run: Column, groups: Column, sure: Column) -> Column:
    """``sure``, and the sizes of other card numbers: the whole run, or else groups that hold no sure number."""
    def other(size: Column, i: Column) -> Column:
        return F.when(size > 0, size).otherwise(F.coalesce(_first_size(
            groups, i + 1, range(6, 0, -1), lambda span, n: span.rlike(OTHER_CARD)
            & ~F.exists(F.slice(sure, i + 1, n), lambda x: x > 0) & _is_card(span)), F.lit(0)))

    whole = run.rlike("^[0-9](?:[ -]?[0-9]){12,18}$") & ~F.exists(sure, lambda x: x > 0) & _is_card(run)
    return F.when(whole, F.array(F.size(groups))).otherwise(F.transform(sure, other))


def _replaced(groups: Column, sizes: Column, key: str) -> Column:
    starts = F.filter(F.sequence(F.lit(1), F.size(sizes)), lambda i: F.get(sizes, i - 1) > 0)
    begin = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"), F.lit(0).alias("n"))

    def step(acc: Column, i: Column) -> Column:
        size = F.get(sizes, i - 1)
        gap = F.array_join(F.slice(groups, acc["next"], F.greatest(i - acc["next"], F.lit(0))), "")
        after = F.regexp_extract(F.get(groups, i + size - 2), "[ -]?$", 0)
        return F.when(i < acc["next"], acc).otherwise(F.struct(
            F.concat(acc["text"], gap, _let(_span(groups, i, size), lambda span: _new_number(span, key)),
                     after).alias("text"), (i + size).alias("next"), (acc["n"] + 1).alias("n")))

    return _let(F.aggregate(starts, begin, step), lambda end: F.struct(
        F.concat(end["text"], F.array_join(F.slice(groups, end["next"], F.size(groups)), "")).alias("text"),
        end["n"].alias("n")))


def _pseudonym(value: Column, key: str) -> Column:
    """What stands for one candidate, and how many values in it were replaced: (text, n)."""
    def part(start: int, length: int) -> Column:
        return F.substring(value, start, length)

    def iso(year: Column, month: Column, day: Column) -> Column:
        return F.concat_ws("-", year, month, day).try_cast("date")

    octets = F.transform(F.split(value, r"\."), lambda x: x.try_cast("int"))
    address = permute_pair(F.get(octets, F.lit(0)) * 256 + F.get(octets, F.lit(1)),
                           F.get(octets, F.lit(2)) * 256 + F.get(octets, F.lit(3)), 65536, 65536, key, "ipv4")
    ipv4 = F.when(F.forall(octets, lambda x: x < 256), _let(address, lambda new: F.concat_ws(".", *[
        x.cast("string") for half in ("a", "b")
        for x in (F.floor(new[half] / 256).cast("int"), (new[half] % 256).cast("int"))])))

    area, group, serial = (part(*x).try_cast("int") for x in ((1, 3), (5, 2), (8, 4)))
    valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
    person = permute_pair((F.when(area > 666, area - 2).otherwise(area - 1)) * 99 + group - 1, serial - 1,
                          898 * 99, 9999, key, "social")
    social = F.when(valid, _let(person, lambda new: F.concat_ws("-", *[
        F.lpad(x.cast("int").cast("string"), n, "0") for x, n in (
            (F.floor(new["a"] / 99) + F.when(new["a"] >= 665 * 99, 2).otherwise(1), 3), (new["a"] % 99 + 1, 2),
            (new["b"] + 1, 4))])))

    iso_date = F.date_format(_moved_date(value.try_cast("date"), key), "yyyy-MM-dd")
    dotted = F.date_format(_moved_date(iso(part(7, 4), part(4, 2), part(1, 2)), key), "dd.MM.yyyy")
    month_first, day_first = iso(part(7, 4), part(1, 2), part(4, 2)), iso(part(7, 4), part(4, 2), part(1, 2))
    slashed = F.coalesce(F.date_format(_moved_date(month_first, key), "MM/dd/yyyy"),
                         F.date_format(_moved_date(day_first, key), "dd/MM/yyyy"))

    prefix = F.coalesce(F.regexp_extract(value, COUNTRY, 0), F.lit(""))
    number = F.substring(value, F.length(prefix) + 1, F.length(value))
    phone = F.concat(prefix, _refill(number, permute_text(F.regexp_replace(number, "[^0-9]", ""), key, "phone")))

    local = F.substring_index(value, "@", 1)
    email = F.concat(permute_text(local, key, "email"), F.substring(value, F.length(local) + 1, F.length(value)))

    single = (F.when(F.contains(value, F.lit("@")), email)
              .when(_exactly(value, IPV4), ipv4)
              .when(_exactly(value, ISO_DATE), iso_date)
              .when(_exactly(value, DOTTED_DATE), dotted)
              .when(_exactly(value, SLASHED_DATE), slashed)
              .when(_exactly(value, SOCIAL), social)
              .otherwise(phone))
    run = value.rlike("^[A-Z0-9]+(?:[ -][A-Z0-9]+)*$") & ~_exactly(value, "|".join([ISO_DATE, SOCIAL, PHONE]))
    return F.when(run, _numbers(value, key)).otherwise(_let(single, lambda new: F.struct(
        F.coalesce(new, value).alias("text"), new.isNotNull().cast("int").alias("n"))))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``text`` by keyed pseudonyms of the same format.

    Covers card numbers (valid check digit) and bank account numbers (valid
    remainder), also where other digits or capitals stand beside them, social security numbers, telephone numbers, IPv4 addresses,
    calendar dates (ISO, dd.MM.yyyy, and slashed ones read month first where
    possible) and the local part of e-mail addresses.  Returns the columns of
    ``docs`` with the new ``text`` and ``n_pseudonyms``, the number of values
    replaced.  Null and empty texts stay as they are, with 0.
    """
    shape = "|".join(SHAPES)
    hint = F.col("text").rlike(HINT)  # most texts hold no candidate: one cheap scan settles them
    spans = docs.withColumns({"__values": F.when(hint, F.regexp_extract_all("text", F.lit(shape), F.lit(0))),
                              "__between": F.when(hint, F.split("text", shape, -1))})
    named = spans.withColumn("__new", F.when(F.size("__values") > 0,
                                             F.transform("__values", lambda v: _pseudonym(v, key))))
    filled = F.zip_with("__between", "__new", lambda gap, new: F.concat(gap, F.coalesce(new["text"], F.lit(""))))
    return (named.withColumn("text", F.when(F.size("__values") > 0, F.array_join(filled, "")).otherwise(F.col("text")))
            .withColumn("n_pseudonyms", F.coalesce(F.aggregate("__new", F.lit(0), lambda n, new: n + new["n"]), F.lit(0))
                        .cast("long"))
            .drop("__values", "__between", "__new"))


def personal_data_pseudonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus with its personal values replaced.

    The key comes from the session setting ``spark.starlane.pseudonym.key``.
    Without it a fixed public key is used, which keeps formats and links but
    can be undone by anyone; set a secret one for real data.
    """
    key = spark.conf.get("spark.starlane.pseudonym.key", "public")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)
