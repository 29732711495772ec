"""The operators applied to a folder that holds ``documents``, ``labels`` and
``embeddings`` as ``<name>.parquet``.

Each query is a function of (spark, folder) and covers the whole table. The
tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import bpe, divergence, embeddings, language, packing, quality, simhash, toxicity, transducer
from quotelake.llm.features import labelled_sample
from quotelake.session import shared_dir

LANGUAGE_SAMPLE = 4000


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(folds: int, fold: int) -> Column:
    """Documents that nothing is learned from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its SimHash over three-word shingles, and the smallest
    doc_id reachable over fingerprints at most two bits apart."""
    found = simhash.near_duplicates(_read(spark, folder, "documents"), words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number and digest of its tokens, and the digest of the
    text that they decode to."""
    tokenizer = bpe.from_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(_read(spark, folder, "documents"), tokenizer, decoded_too=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def streamed_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """As ``token_round_trip``, by the transducer and with another vocabulary."""
    tokenizer = bpe.from_json(_tokenizer("byte_bpe_50k.json"))
    encoded = transducer.encode_documents(_read(spark, folder, "documents"), tokenizer, decoded_too=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other in the words they
    use, and the 50 that each overuses most."""
    return divergence.audit(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(_read(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` with the checksum of their ids instead of the ids."""
    shared_dir(docs.sparkSession)
    pieces = packing.cut_documents(docs, bpe.from_json(_tokenizer("byte_bpe_50k.json")))
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(checked.checkpoint())


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str) -> toxicity.OrdinalModel:
    """Learned from the toxicity grades of the labelled documents."""
    return toxicity.fit(*labelled_sample(docs, _read(spark, folder, "labels").select("doc_id", "toxic")))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected for it."""
    docs = _read(spark, folder, "documents")
    severity = toxicity.severity(F.col("text"), toxicity_model(spark, docs, folder))
    return docs.select("doc_id", severity.alias("severity")).withColumn(
        "rejected", F.col("severity") >= toxicity.REJECT_FROM
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out."""
    docs, held_out = _read(spark, folder, "documents"), _held_out(3, 1)
    network = language.fit(*labelled_sample(docs, docs.select("doc_id", "lang"), ~held_out, LANGUAGE_SAMPLE))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector how many others have a cosine of 0.95 with it or more, and
    the smallest vec_id reachable over such links."""
    return embeddings.near_duplicates(_read(spark, folder, "embeddings"), threshold=0.95)


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    """Learned from three quarters of the labelled documents."""
    return quality.fit(*labelled_sample(docs, _read(spark, folder, "labels").select("doc_id", "quality"), ~_held_out(4, 2)))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of them is held out."""
    docs = _read(spark, folder, "documents")
    score = quality.score(F.col("text"), quality_model(spark, docs, folder))
    return docs.select("doc_id", _held_out(4, 2).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality.ACCEPT_FROM).cast("int")
    )
