"""Personal data in texts: candidate spans scored by boosted trees.

High-recall patterns propose spans of several kinds, which may overlap. Spans
that their kind's own rules confirm are always taken. For the kinds without such
rules, boosted trees judge format and context. They learn from made-up labelled
sentences, so the same text gives the same spans in every table. Features are
yes-or-no questions, so the trees' scores reduce to a lookup by kind and answers.
Each kind has a threshold of its own, the lowest score at which enough spans are
right in sentences that the trees have not seen. Everything runs as native
expressions, in one pass over the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.pii_examples import iban_remainder, labelled_sentences
from farebox.llm.spans import located
from farebox.session import checkpointed
from farebox.sources.tables import read_table

#: Share of accepted spans that have to be right in the sentences kept for calibration.
PRECISION = 0.95
CONTEXT = 30


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_ip(text: Column) -> Column:
    return F.forall(F.split(text, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int") <= 255)


def _is_card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _is_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(10, 15)


#: Length of an IBAN by country. Written in groups of four, most end with a shorter group.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """An IBAN of its country's length, or else any run of groups as long as one."""
    group, end = r"(?:\x20?[A-Z0-9]{4})", "(?![A-Za-z0-9])"
    known = [
        f"(?:{countries})[0-9]{{2}}{group}{{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + end
        for n, countries in IBAN_LENGTHS.items()
    ]
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:{group}{{3,7}}(?:\x20?[A-Z0-9]{{1,3}})?|{group}{{2}}\x20?[A-Z0-9]{{3}}){end}"
    return "(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join([*known, other]) + ")"


# A match may begin where the last one ended, or where no character of its first run stands
# before it; starts inside a run could only fail again.
#: Kind, what a text must contain, pattern, and the rule that confirms a match (None: none does).
GENERATORS: list[tuple[str, str, str, Callable[[Column], Column] | None]] = [
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda t: F.lit(True)),
    ("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    ("card", "", r"[0-9](?:[\x20-]?+[0-9])++", _is_card),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
    ("local_phone", "", r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])", None),
    ("national_id", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", None),
    ("iban", "", _iban_pattern(), None),
    ("masked_email", "at", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*", None),
]
BASE_KINDS = ["email", "ip", "card", "phone"]
ADDED_KINDS = [kind for kind, *_ in GENERATORS if kind not in BASE_KINDS]


def _could_be_right(text: Column) -> Column:
    """Whether an IBAN's check digits are right, or a nine-digit national id lies in the ranges given out; else false."""
    national = text.rlike(r"\A(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\z")
    return national | F.when(text.rlike(r"\A[A-Z]{2}[0-9]{2}"), iban_remainder(text) == 1).otherwise(False)


#: Questions about a span (its text, what stands before it).
FEATURES: list[Callable[[Column, Column], Column]] = [
    lambda text, before: text.rlike(r"[\x20-]"),
    lambda text, before: text.contains("."),
    lambda text, before: text.contains("("),
    lambda text, before: F.length(text) >= 12,
    lambda text, before: F.length(text) >= 18,
    lambda text, before: F.length(_digits(text)) >= 9,
    lambda text, before: before.rlike(r"(?i)\b(?:call|phone|tel|mobile|fax|contact|mail|reach|write)\b"),
    lambda text, before: before.rlike(r"(?i)\b(?:card|account|iban|ssn|id|number|address|server|host)\b"),
    lambda text, before: before.rlike(r"[0-9][.,:/-]?$"),
    lambda text, before: before.rlike(r"(?i)\b(?:version|release|page|isbn|figure|section|table|order|invoice|part|serial|model|tracking|licence|code)\b"),
    lambda text, before: _could_be_right(text),
]


def _candidates(text: Column) -> Column:
    """All proposed spans: kind number, place, whether confirmed, answers as bits."""

    def judge(number: int, rule: Callable[[Column], Column] | None) -> Callable[[Column], Column]:
        def judged(span: Column) -> Column:
            before = F.substring(text, F.greatest(F.lit(1), span["start"] - CONTEXT + 1).cast("int"), F.least(F.lit(CONTEXT), span["start"]).cast("int"))
            bits = sum((F.when(ask(span["text"], before), 1 << k).otherwise(0) for k, ask in enumerate(FEATURES)), F.lit(0))
            confirmed = F.coalesce(rule(span["text"]), F.lit(False)) if rule else F.lit(None).cast("boolean")
            return F.struct(
                F.lit(number).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                confirmed.alias("confirmed"), bits.cast("int").alias("answers"),
            )

        return judged

    groups = []
    none = F.array().cast("array<struct<kind: int, start: bigint, end: bigint, confirmed: boolean, answers: int>>")
    for number, (_, needed, pattern, rule) in enumerate(GENERATORS):
        some = text.contains(needed) if needed else text.rlike("[0-9]")
        groups.append(F.when(some, F.transform(located(text, F.lit(pattern)), judge(number, rule))).otherwise(none))
    return F.concat(*groups)


def _accepted_answers(spark: SparkSession) -> dict[int, str]:
    """For each added kind's number, a 1 or 0 by answers: whether their boosted score reaches the kind's threshold."""
    numbers = {kind: k for k, (kind, *_) in enumerate(GENERATORS) if kind in ADDED_KINDS}
    names = [f"f{k}" for k in range(len(FEATURES))] + [f"is_{kind}" for kind in numbers]
    asked = [F.col("answers").bitwiseAND(1 << k).cast("boolean") for k in range(len(FEATURES))] + [F.col("kind") == k for k in numbers.values()]
    ask = [question.cast("double").alias(name) for question, name in zip(asked, names, strict=True)]
    spans = labelled_sentences(spark).select("id", "personal", F.col("kind").alias("name"), F.explode(_candidates(F.col("text"))).alias("s"))
    own = F.get(F.array(*[F.lit(kind) for kind, *_ in GENERATORS]), F.col("s.kind")) == F.col("name")
    rows = spans.where(own).groupBy(
        "s.kind", "s.answers", F.col("personal").cast("double").alias("label"), (F.xxhash64("id") % 2 == 0).alias("learn")
    ).agg(F.count(F.lit(1)).cast("double").alias("n"))
    counts = checkpointed(rows.coalesce(1))
    join = VectorAssembler(inputCols=names, outputCol="features")
    model = GBTClassifier(labelCol="label", weightCol="n", maxIter=10, maxDepth=4, seed=1).fit(join.transform(counts.where("learn").select("label", "n", *ask)))
    every = spark.range(1 << len(FEATURES), numPartitions=1).select(
        F.col("id").cast("int").alias("answers"), F.explode(F.array(*[F.lit(k) for k in numbers.values()])).alias("kind")
    )
    scored = model.transform(join.transform(every.select("kind", "answers", *ask)))
    scores = {(r["kind"], r["answers"]): r["p"] for r in scored.select("kind", "answers", F.get(vector_to_array("probability"), F.lit(1)).alias("p")).collect()}
    unseen = counts.where("not learn").collect()
    accepted = {}
    for kind in numbers.values():
        right = total = 0
        threshold = 2.0
        own_rows = sorted((r for r in unseen if r["kind"] == kind), key=lambda r: -scores[kind, r["answers"]])
        for score, group in groupby(own_rows, key=lambda r: scores[kind, r["answers"]]):
            for row in group:
                right, total = right + row["n"] * row["label"], total + row["n"]
            if right >= PRECISION * total:
                threshold = score
        accepted[kind] = "".join("1" if scores[kind, a] >= threshold else "0" for a in range(1 << len(FEATURES)))
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """`docs` with a column `spans` of the personal data in `text`: kind, start, end, confirmed.

    Places are code points, the end exclusive; spans are sorted by start, then
    kind, and may overlap, but none that the trees add lies inside a confirmed
    one. Null texts count as empty and have none. An existing column `spans` is
    replaced; all others and all rows, repeated ones too, are kept.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    accepted = F.lit(None).cast("string")
    tables = _accepted_answers(docs.sparkSession)

    def good(s: Column) -> Column:
        table = accepted
        for kind, answers in tables.items():
            table = F.when(s["kind"] == kind, answers).otherwise(table)
        return F.coalesce(s["confirmed"], F.substring(table, s["answers"] + 1, F.lit(1)) == "1")

    proposed = docs.withColumn("spans", F.filter(_candidates(text), good))
    inside = lambda s: F.exists("spans", lambda c: c["confirmed"] & (c["start"] <= s["start"]) & (s["end"] <= c["end"]))
    kept = F.filter("spans", lambda s: s["confirmed"].isNotNull() | ~F.coalesce(inside(s), F.lit(False)))
    names = F.array(*[F.lit(kind) for kind, *_ in GENERATORS])
    shown = F.transform(
        F.array_sort(F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("number"), s["end"].alias("end"), s["confirmed"].alias("c")))),
        lambda s: F.struct(F.get(names, s["number"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.coalesce(s["c"], F.lit(False)).alias("confirmed")),
    )
    return proposed.withColumn("spans", shown)


def redact(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind in angle brackets."""
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.concat(state["out"], gap, F.lit("<"), span["kind"], F.lit(">"))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, new).otherwise(state["out"]).alias("out"))

    done = F.aggregate("spans", zero, step)
    rest = F.substring(F.col("text"), (done["at"] + 1).cast("int"), F.length("text"))
    clean = F.when(F.size("spans") > 0, F.concat(done["out"], rest)).otherwise(F.col("text"))
    return find_personal_data(docs).withColumn("text", clean).drop("spans")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["confirmed"])
    show = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(show(base), 256).alias("base_sha256"), show("spans").alias("spans"))
