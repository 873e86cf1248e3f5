"""Jobs over the tables of a folder: ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels``. Most take ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (
    embeddings,
    fuzzy_lines,
    mixing,
    packing,
    pages,
    quality,
    ranking,
    repeats,
    simhash,
    spelling,
    token_store,
    toxicity,
)
from shelfcast.llm.storage import new_folder
from shelfcast.llm.tokens import default_file
from shelfcast.sources.tables import read_table

#: Sources take these weights in turn, and share this multiple of all words; none is repeated more often.
WEIGHTS, SHARE, MAX_EPOCHS = (3, 1, 2), 1.5, 2
SEQUENCE_TOKENS = 4096


def token_planes(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents in compressed planes, read them back, and return each one's place and checksum."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), path, default_file("byte_bpe_50k.json"), end_id=2)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix to target source weights takes."""
    taken = mixing.repetitions(read_table(spark, root, "documents"), WEIGHTS, SHARE, MAX_EPOCHS)
    return taken.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash of four-word shingles, linked at four bits or fewer."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle=4, max_distance=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those removed as part of earlier documents' passages, and a digest of the rest."""
    found = repeats.drop_repeated_passages(read_table(spark, root, "documents"), min_words=13)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in packed training sequences."""
    return packing.pack_documents(
        read_table(spark, root, "documents"), default_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept in view of its source."""
    return quality.quality_report(read_table(spark, root, "documents"))


def fuzzy_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur before in the same or nearly the same words."""
    return fuzzy_lines.line_report(read_table(spark, root, "documents"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, root, "pages"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every embedding among those of its label."""
    return embeddings.near_vectors(read_table(spark, root, "embeddings"), min_cosine=0.98)


def ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranking.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), top=50)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned without the labels of one fifth of them, which are held out."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = toxicity.toxicity(docs, toxicity.fit(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """Words of at least six letters that occur five times or more, with the frequent word that each may be a variant of."""
    return spelling.group_variants(spelling.word_counts(docs, min_length=6).where("n >= 5"), ratio=5)
