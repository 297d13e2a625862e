"""License scan of texts by ordered signature rules, in native expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.license_rules import license_rules
from farebox.llm.spans import located
from farebox.sources.tables import read_table

#: Phrases that always name a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: A text without any of these has no detection; every rule's matches hold one.
GATES = [" licen", " cc ", " cc0", " gpl", " lgpl", " agpl", " bsd ", " 0bsd ", " permission ", " public ", " rights reserved ", " gfdl ", " mpl ", " apache ",
         " asl ", " epl ", " edl ", " cddl", " cpl ", " cpal ", " eupl", " artistic ", " bsl ", " busl ", " libpng ", " unlicense", " wtfpl ", " odbl", " odc by ",
         " pddl", " cdla ", " ofl ", " psf ", " same terms ", " openssl ", " w3c ", " ms pl ", " ms rl ", " apsl ", " ipl ", " osl ", " afl ", " ecl ",
         " cecill ", " mulan", " sspl", " elv2 ", " polyform ", " openrail", " creativeml ", " unencumbered ", " advertising ", " clause ",
         " nor the names ", " proprietary ", " unauthorized ", " expat ", " redistribution ", " creativecommons ",
         " creative commons ", " released under ", " distributed under ", " available under ", " provided under "]
#: "License: MIT" and "MIT or Apache" as words in their own case: in small letters, "mit" is also a German and a French word.
CAPITAL_MIT = (
    "(?<= )(?:(?i:licen[cs]ed?(?: identifier| type| is)?) MIT|MIT(?= (?i:licensed|(?:or |and )?apache) )|(?<= (?i:apache|2 0) (?i:or|and) )MIT)(?= )"
)
SCORES = {1: 0.5, 2: 0.8, 3: 1.0}


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column, cased: Column) -> Column:
    """Matches of CAPITAL_MIT and of all rules whose keyword occurs: label, rank, word places."""
    rules = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("rank"), F.lit(c).alias("keyword"), F.lit(d).alias("pattern")) for a, b, c, d in license_rules()])
    tried = F.filter(rules, lambda rule: words.contains(rule["keyword"]) & F.rlike(words, rule["pattern"]))

    def matches(text: Column, pattern: Column, rank: Column, label: Column) -> Column:
        return F.transform(
            located(text, pattern, _spaces),
            lambda span: F.struct((span["start"] - 1).alias("start"), (-span["end"]).alias("back"), (-rank).alias("order"), label.alias("label")),
        )

    found = F.flatten(F.transform(tried, lambda rule: matches(words, rule["pattern"], rule["rank"], rule["label"])))
    capital = F.when(cased.contains(" MIT "), matches(cased, F.lit(CAPITAL_MIT), F.lit(1), F.lit("mit")))
    return F.concat(found, F.coalesce(capital, F.array().cast("array<struct<start: bigint, back: bigint, order: int, label: string>>")))


def _outermost(found: Column) -> Column:
    """Detections that no other one of equal or higher rank contains; of equal ones the first.

    In order of start, longest first, one that ends no later than an earlier one
    of at least its rank lies inside it.
    """
    kind = "array<struct<label: string, rank: int, start: bigint, end: bigint>>"
    far = lambda: F.lit(-1).cast("long")
    zero = F.struct(far().alias("e1"), far().alias("e2"), far().alias("e3"), F.array().cast(kind).alias("kept"))

    def step(state: Column, d: Column) -> Column:
        rank, end = -d["order"], -d["back"]
        reached = F.greatest(state["e3"], F.when(rank <= 2, state["e2"]), F.when(rank <= 1, state["e1"]))
        span = F.struct(d["label"].alias("label"), rank.alias("rank"), d["start"].cast("long").alias("start"), end.cast("long").alias("end"))
        kept = F.when(end > reached, F.concat(state["kept"], F.array(span).cast(kind))).otherwise(state["kept"])
        ends = [F.greatest(state[f"e{k}"], F.when(rank == k, end)).cast("long").alias(f"e{k}") for k in (1, 2, 3)]
        return F.struct(*ends, kept.alias("kept"))

    return F.aggregate(F.array_sort(found), zero, step)["kept"]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, phrases and detections of the licenses that `text` names.

    Words are runs of digits, letters a-z without regard to case and characters
    outside ASCII. `phrases` has every place of PHRASES (label, start, end in
    words); `detections` what the signature rules find (label, rank, start, end),
    without those inside another of at least the same rank. Null texts count as
    empty. Columns of `docs` with these names are replaced, all rows are kept.
    """
    cased = F.regexp_replace(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " ")
    words = F.translate("_cased", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kind = "array<struct<label: string, start: bigint, end: bigint>>"

    def hits(phrase: str, label: str) -> Column:
        spans = located(F.col("_words"), F.lit(f"(?<= ){phrase}(?= )"), _spaces)
        named = F.transform(spans, lambda s: F.struct(F.lit(label).alias("label"), (s["start"] - 1).alias("start"), s["end"].alias("end")))
        return F.when(F.col("_words").contains(f" {phrase} "), named.cast(kind)).otherwise(F.array().cast(kind))

    places = [hits(phrase, label) for phrase, label in PHRASES.items()]
    gated = F.col("_words").rlike(" (?:" + "|".join(gate[1:] for gate in GATES) + ")")
    none = F.array().cast("array<struct<label: string, rank: int, start: bigint, end: bigint>>")
    return (
        docs.withColumn("_cased", cased)
        .withColumn("_words", words)
        .withColumn("n_words", (_spaces(F.col("_words")) - 1).cast("long"))
        .withColumn("phrases", F.concat(*places))
        .withColumn("detections", F.when(gated, _outermost(_detections(F.col("_words"), F.col("_cased")))).otherwise(none))
        .drop("_words", "_cased")
    )


def run_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = lambda spans: F.transform(spans, lambda s: s["label"])
    starts = F.transform("phrases", lambda s: s["start"])
    show = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    ranks = F.transform("detections", lambda d: d["rank"])
    best = F.greatest(F.coalesce(F.array_max(ranks), F.lit(0)), F.when(F.size("phrases") > 0, 2).otherwise(0))
    score = F.when(best == 3, SCORES[3]).when(best == 2, SCORES[2]).when(best == 1, SCORES[1]).otherwise(0.0)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        show(names("phrases")).alias("base_labels"), show(F.concat(names("phrases"), names("detections"))).alias("labels"), score.alias("score"),
    )
