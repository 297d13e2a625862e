"""Training corpus from raw documents: filter, deduplicate, decontaminate, redact, pack.

Each stage takes what the one before kept, written as Parquet below the shared
checkpoint folder. All stages but the last return the columns of documents.
Documents whose doc_id is null or repeated are judged row by row like all others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.decontaminate import benchmark_matches
from farebox.llm.minhash_dedup import near_duplicates
from farebox.llm.packing import default_tokenizer, pack
from farebox.llm.pii import redact
from farebox.llm.toxicity import held_out, toxicity_scores
from farebox.session import work_path, written
from farebox.sources.tables import read_table

TOXIC_SCORE = 0.7
#: More rows than one Parquet file holds.
ROWS_PER_FILE = 1 << 40


def _keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a number of its own, `row`, for every row, whatever its doc_id.

    It is the row's place in its Parquet file, so it stays the same however often
    the files are read and no text is copied. Rows that come from no single scan
    are written first.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        docs = written(docs, "corpus-rows")
        return _keyed(docs)
    files = placed.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    files = written(files, "corpus-files")
    return placed.join(files, "file").withColumn("row", F.col("number") * ROWS_PER_FILE + F.col("place")).drop("file", "number", "place")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row").alias("doc_id"), "text")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of `rows` whose number is no doc_id of `rejected`.

    The rejected numbers are written as bitmaps, one bit for each row of a file.
    Spark broadcasts them while they are small, so that no text is shuffled.
    """
    number = F.col("row") + 1  # bitmaps count from 1: a file's first row shares one with those that follow
    block, bit = F.bitmap_bucket_number(number).alias("block"), F.bitmap_bit_position(number)
    marks = rejected.select(F.col("doc_id").alias("row")).groupBy(block).agg(F.bitmap_construct_agg(bit).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (bit % 8).cast("int")) == 1
    placed = rows.select("*", block).join(written(marks, "corpus-rejected"), "block", "left")
    return placed.where(~F.coalesce(marked, F.lit(False))).drop("row", "block", "marks")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC_SCORE."""
    rows = _keyed(docs)
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id")).select("doc_id", "toxic")
    known = rows.select("row", "doc_id").join(labels, "doc_id").select(F.col("row").alias("doc_id"), "toxic")
    return _without(rows, toxicity_scores(_texts(rows), known).where(F.col("score") >= TOXIC_SCORE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the least doc_id, one without an id last."""
    rows = _keyed(docs)
    groups = near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    members = written(groups.join(rows.select("row", "doc_id"), "row").select("row", "component_id", order.alias("order")), "corpus-groups")
    kept = members.groupBy("component_id").agg(F.min("order").alias("least")).select(F.col("least.row").alias("row"))
    return _without(rows, members.join(kept, "row", "left_anti").select(F.col("row").alias("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    rows = _keyed(docs)
    found = benchmark_matches(_texts(rows), read_table(spark, sf_dir, "benchmark"))
    return _without(rows, found.where(F.size("items") > 0))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind; n_chars follows the text."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
