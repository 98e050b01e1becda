"""The named jobs of this package: one operator each, over the tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import bpe, decontamination, language_model, licenses, manifest, mixing, neighbours, phrases, simhash, token_counts, toxicity, url_filter
from sensorium.llm.words import lower_ascii
from sensorium.sources.tables import read_table

#: Hosts and sections that a crawl keeps or leaves out.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def _in_fold(modulus: int, remainder: int, id_col: str = "doc_id"):
    """Whether a row is held out: its id's CRC-32, as text, leaves ``remainder``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % modulus == remainder, F.lit(False))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash (16 hex digits) and the smallest id among its near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its url's host, path, deciding rule and verdict."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it is there."""
    found = decontamination.find_contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 512-token context."""
    counts = token_counts.count_tokens(read_table(spark, base_dir, "documents"), "byte_bpe_50k.json")
    return counts.withColumnRenamed("id", "doc_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The classifier learned from the labelled rows outside the held-out fifth."""
    return toxicity.fit_toxicity(docs, labels.where(~_in_fold(5, 0)))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out fifth."""
    docs = read_table(spark, base_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, base_dir, "labels")))
    return scores.select(
        F.col("id").alias("doc_id"), _in_fold(5, 0, "id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes, repeats counted."""
    return mix_summary(read_table(spark, base_dir, "documents"))


def mix_summary(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken from it."""
    pieces = mixing.mix_sources(docs)
    taken = pieces.groupBy("row", "id", "size", "source_size", "target").agg(F.sum("n_words").alias("taken"))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in every document: which, how complete and where."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned from the six sevenths that are not held out."""
    scores = language_model.score_documents(read_table(spark, base_dir, "documents"), ~_in_fold(7, 2))
    return scores.select(F.col("id").alias("doc_id"), _in_fold(7, 2, "id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words attract each other most."""
    return phrases.mine_phrases(read_table(spark, base_dir, "documents"))


def token_round_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to, to compare tokenizer versions."""
    encoded = bpe.encode_texts(read_table(spark, base_dir, "documents"), "byte_bpe_50k.json")
    both = bpe.decode_tokens(encoded, "byte_bpe_50k.json")
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return both.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's Merkle proof, and whether it still holds after a third of the texts were lower-cased."""
    docs = read_table(spark, base_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    altered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    now = F.when(altered, lower_ascii(F.col("text"))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", manifest.hash_fields(*fields, F.col("text")).alias("digest"), manifest.hash_fields(*fields, now).alias("now"))
    proofs = manifest.prove_rows(leaves)
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    proofs = proofs.withColumn("proof_sha256", F.sha2(siblings, 256)).withColumn("folded_root", manifest.fold(F.col("now"), F.col("path")))
    return proofs.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
