"""Each operation applied to a folder of tables: ``documents``, ``labels`` and ``embeddings`` as Parquet.

Every function takes ``(spark, folder)`` and covers all rows and whole texts.
Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from openrank.llm import bpe, fingerprints, language_id, line_dedup, near_dedup, packing, phrases, quality, spelling, token_files, top_k, toxicity, vector_dedup
from openrank.sources.scratch import new_work_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
TOXIC_FROM = 0.7


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fold of a document, from its id alone; one fold is held out when a model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = language_id.fit(docs.where(_fold(4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, table(spark, folder, "labels").where(_fold(3) != 1))
    held_out, predicted = (_fold(3) == 1).alias("held_out"), (F.col("score") >= 0.5).cast("int").alias("predicted")
    return quality.score(docs, model).select("doc_id", held_out, "score", predicted)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(_fold(3) != 1))
    held_out, predicted = (_fold(3) == 1).alias("held_out"), (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return toxicity.score(docs.select("doc_id", "text"), model).select("doc_id", held_out, "score", predicted)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token files, then place and checksum each from the files."""
    files = new_work_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_digests(spark, files)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again; digests of both."""
    return bpe.round_trip_digests(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the 5 others with the highest integer inner product."""
    vectors = top_k.quantised(table(spark, folder, "embeddings"), "embedding", 256)
    return top_k.search(vectors, vectors.where("vec_id % 50 = 0"), 5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by four-word shingle sets with a similarity of 0.8 or more."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), words=4, similarity=0.8)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 or more words that an earlier one has."""
    cleaned = line_dedup.remove_repeated_runs(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "removed_words", "text")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return phrases.collocations(table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents, with letters lost here and there, and the commoner words they are variants of."""
    counts = spelling.word_counts(table(spark, folder, "documents"), flaw=97)
    return spelling.spelling_variants(counts.where("length(word) >= 5 and n >= 3"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that are linked by a cosine of 0.93 or more."""
    return vector_dedup.near_vectors(table(spark, folder, "embeddings"), cosine=0.93)
