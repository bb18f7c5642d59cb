"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. ``folder``
holds the tables ``documents`` and ``labels``, from which the toxicity and
language models learn. All stages but the last keep the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.llm import language_id, line_dedup, near_dedup, packing, toxicity
from openrank.llm.queries import END_ID, SEQUENCE_TOKENS, TOXIC_FROM, table, tokenizer_file
from openrank.sources.scratch import new_work_folder


# Ordinary text costs the language model 2 or 3 bits a byte, ids and digits up to 9. A text that costs
# twice as many bits as it has consists of letters that no known language uses.
FOREIGN_BITS = 16


def _set_apart(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns and ``text``, and the rest as ``others``, out of reach of columns that a step adds."""
    return docs.select(F.struct(*(F.col(c) for c in docs.columns if c != "text")).alias("others"), *columns, "text")


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` out of rows that were set apart."""
    return rows.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches 0.7."""
    model = toxicity.fit(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return _restored(toxicity.score(_set_apart(docs), model).where(F.col("score") < TOXIC_FROM), docs)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those written in the letters of no known language.

    Where ``documents`` names no language at all, only texts without letters go.
    """
    model = language_id.fit(table(spark, folder, "documents"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("bits_per_byte") < FOREIGN_BITS)
    return _restored(language_id.identify(_set_apart(docs), model).where(known), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document has.

    A document goes if nothing is left, or only scraps between such passages:
    fewer words than a passage has, and fewer than were cut.
    """
    left = F.regexp_count("text", F.lit(r"\S+"))
    scraps = (left < line_dedup.MIN_WORDS) & (left < F.col("removed_words"))
    return _restored(line_dedup.remove_repeated_runs(_set_apart(docs, "doc_id")).where((left > 0) & ~scraps), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; null ids come last.

    Each row counts as a document of its own, whether or not its id is repeated or missing.
    """
    stored = new_work_folder(spark, "numbered-documents")
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last())
    ordered.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("row")).write.parquet(stored)
    numbered = spark.read.parquet(stored)
    kept = near_dedup.near_duplicates(numbered.select(F.col("number").alias("doc_id"), "row.text")).where("kept")
    return numbered.join(kept.select(F.col("doc_id").alias("number")), "number", "left_semi").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("repeated passages", drop_repeated_passages),
    ("near duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are stored in the session's shared folder."""
    rows, stored = table(spark, folder, "documents"), new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, rows, folder).write.parquet(f"{stored}/{number}")
        rows = spark.read.parquet(f"{stored}/{number}")
    return rows
