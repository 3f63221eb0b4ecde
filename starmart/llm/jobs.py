"""The training-data jobs over a folder of tables: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import decontamination, language_model, near_text, quality, repeats, surrogates, toxicity, url_rules, vectors
from starmart.llm.learning import remainder
from starmart.llm.packing import pack_documents, read_tokenizer
from starmart.llm.pieces import PieceModel, encode_documents

#: Which sites' pages may be used; the longest rule decides.
SITE_RULES = (
    url_rules.SiteRule("allow", "com"),
    url_rules.SiteRule("block", "example.com", "/en/"),
    url_rules.SiteRule("allow", "www.example.com", "/en/"),
    url_rules.SiteRule("block", "net", "/es/"),
    url_rules.SiteRule("block", "net", "/fr/"),
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The key in ``spark.starmart.surrogateKey``; without it surrogates are the same for everyone."""
    return spark.conf.get("spark.starmart.surrogateKey", "starmart")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates and whether it is kept, for every document."""
    return near_text.near_duplicates(_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.95 or more."""
    return vectors.near_vectors(_table(spark, root, "embeddings"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without passages that an earlier document holds."""
    return repeats.repeated_passages(_table(spark, root, "documents")).drop("kept_text")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them."""
    return encode_documents(_table(spark, root, "documents"), PieceModel.load())


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return surrogates.replace_personal_data(_table(spark, root, "documents"), surrogate_key(spark))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether it is kept."""
    return quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a seventh of them is held out of the training."""
    return language_model.score_language(_table(spark, root, "documents"), remainder("doc_id", 7) == 2)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"), SITE_RULES)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of the training."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens go in sequences of 1,024."""
    return pack_documents(_table(spark, root, "documents"), read_tokenizer(), with_ids=False)
