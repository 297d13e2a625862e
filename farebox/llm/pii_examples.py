"""Made-up sentences that teach which unconfirmed spans are personal.

Each holds one value of a kind, invented from a number, in a sentence that either
gives someone's own data or names something else of the same shape. The model
learned from them is the same for every table, so what is found in a text never
depends on the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXAMPLES = 6000

# Sentences around a value, by kind: personal ones, then others. IBANs are wrong ones in the second half of each list.
SENTENCES = {
    "local_phone": (
        ["@", "call me at @ tonight", "Phone: @", "my mobile is @.", "you can reach us on @", "Anna Smith, @", "tel. @", "text @ for help", "his number is @"],
        ["order @", "part no. @", "ISBN @", "invoice @ was paid", "see table @", "version @", "serial @", "tracking code @", "model @"],
    ),
    "national_id": (
        ["@", "SSN @", "my social security number is @", "id: @", "Ann Smith (@)", "born in Ohio, @", "taxpayer @"],
        ["part no. @", "order @", "invoice @", "serial @", "version @", "model @ is sold out", "see figure @"],
    ),
    "iban": (
        ["@", "pay to @ today", "IBAN @", "my account is @", "wire it to @.", "IBAN: @", "account @", "bank account number @"],
        ["serial @", "model @", "part no. @", "order @", "@", "version @ of the firmware", "licence key @", "the code was @"],
    ),
    "masked_email": (["@", "write to @", "mail: @", "contact @ for more", "Ann Smith, @"], ["see figure @", "version @", "table @"]),
}
IBAN_FORMS = {"DE": 18, "GB": 18, "NL": 14, "FR": 23, "AT": 16, "NO": 11}


def iban_remainder(iban: Column) -> Column:
    """An IBAN's remainder by 97 (1 if it is right): its first four characters go last, letters count from 10."""
    plain = F.regexp_replace(iban, r"\x20", "")
    moved = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step)


def _digits(n: int, salt: int) -> Column:
    """`n` digits that follow from the row's number; the first is not 0."""
    number = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(9 * 10 ** (n - 1))) + 10 ** (n - 1)
    return number.cast("string")


def _pick(options: list, salt: int) -> Column:
    options = [o if isinstance(o, Column) else F.lit(o) for o in options]
    return F.get(F.array(*options), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int"))


def _values() -> dict[str, tuple[Column, Column]]:
    """For each kind, a value for a personal sentence and one for another."""
    mark = _pick(["-", ".", " "], 1)
    phone = F.concat(_pick([F.concat(F.lit("("), _digits(3, 2), F.lit(") ")), F.concat(_digits(3, 2), mark)], 3), _digits(3, 4), mark, _digits(4, 5))
    area = F.lpad((F.pmod(F.xxhash64("id", F.lit(6)), F.lit(665)) + 1).cast("string"), 3, "0")
    national = F.concat_ws("-", area, _digits(2, 7), _digits(4, 8))
    body = [F.concat(F.lit(c), F.substring(F.concat(_digits(12, 9), _digits(12, 10)), 1, n)) for c, n in IBAN_FORMS.items()]
    code = _pick(body, 11)
    build = lambda check: F.concat(F.substring(code, 1, 2), check, F.substring(code, 3, 99))
    right = F.lpad((98 - iban_remainder(build(F.lit("00")))).cast("string"), 2, "0")
    wrong = F.lpad((F.pmod(right.cast("int") + 7, F.lit(97)) + 2).cast("string"), 2, "0")
    spaced = lambda iban: _pick([iban, F.trim(F.regexp_replace(iban, "(.{4})", "$1 "))], 12)
    masked = F.concat(_pick(["ann", "bob.lee", "c-diaz7"], 13), _pick(["(at)", " [at] ", " (at) "], 14), _pick(["example.org", "mail.example.com", "example"], 15))
    return {"local_phone": (phone, phone), "national_id": (national, national), "iban": (spaced(build(right)), spaced(build(wrong))), "masked_email": (masked, masked)}


def labelled_sentences(spark: SparkSession) -> DataFrame:
    """Columns: id, kind, personal and text. A wrong IBAN is still personal where the sentence says it is one."""
    number, personal = F.pmod(F.col("id"), F.lit(len(SENTENCES))), F.pmod(F.floor(F.col("id") / len(SENTENCES)), F.lit(2)) == 0
    kind, text = F.lit(None).cast("string"), F.lit(None).cast("string")
    for k, ((name, (own, other)), (value, stray)) in enumerate(zip(SENTENCES.items(), _values().values(), strict=True)):
        named = own[len(own) // 4 :] if name != "iban" else [s for s in own if "IBAN" in s or "account" in s]
        mistyped = F.replace(_pick(named, 21), F.lit("@"), stray)
        mine = F.when(F.pmod(F.xxhash64("id", F.lit(22)), F.lit(4)) == 0, mistyped).otherwise(F.replace(_pick(own, 23), F.lit("@"), value))
        sentence = F.when(personal, mine).otherwise(F.replace(_pick(other, 24), F.lit("@"), stray))
        kind, text = F.when(number == k, name).otherwise(kind), F.when(number == k, sentence).otherwise(text)
    return spark.range(EXAMPLES, numPartitions=1).select("id", kind.alias("kind"), personal.alias("personal"), text.alias("text"))
