"""Jobs that run each corpus operator with its production settings on a full table in a data directory.

The jobs return audit rows (scores, counts and digests). Use the operators directly to get texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geocloak.llm.byte_bpe import ByteBpe
from geocloak.llm.digests import hash_ids_by_group
from geocloak.llm.embedding_dedup import group_similar_embeddings
from geocloak.llm.html_extraction import (
    extract_article_text,
    extract_main_text,
    fit_extractor,
    sample_training_pages,
)
from geocloak.llm.importance_resampling import resample
from geocloak.llm.jaccard_join import group_near_duplicates
from geocloak.llm.labels import is_held_out, quality_model, toxicity_model
from geocloak.llm.packing import pack_documents
from geocloak.llm.prefix_trie import PrefixTrie, build_prefix_trie
from geocloak.llm.secrets import STRONG_KINDS, scan_secrets
from geocloak.llm.tables import read_corpus_table
from geocloak.llm.token_counts import count_word_pieces
from geocloak.llm.top_k import top_k_search
from geocloak.llm.vocabularies import (
    read_ranks,
    read_word_pieces,
    resolve_tokenizer_path,
)
from geocloak.llm.winnowing import fingerprint_documents

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_PIECES_FILE = "piece_bpe_32k.model"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its group, and whether it is the one kept."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product matches among all vectors for each vector whose id is divisible by 50."""
    return top_k_search(
        read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on sampled pages labelled by their `article` element."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = fit_extractor(
        sample_training_pages(pages).withColumn("text", extract_article_text("html"))
    )
    texts = pages.select(
        "page_id", "url", extract_main_text("html", model).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its near-duplicate group at Jaccard similarity >= 0.75."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's span count per strong secret kind, a digest of those spans, and all `spans` as text."""

    def format_spans(spans):
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds):
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    strong_kind_names = [kind.name for kind in STRONG_KINDS]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kind_names
        ),
        F.sha2(format_spans(filter_spans(*strong_kind_names)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return _predict_with_threshold(docs, model.score("text"), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return _predict_with_threshold(docs, model.score("text"), QUALITY_THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded text."""
    bpe = ByteBpe(read_ranks(resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)))
    return bpe.encode(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each packed piece's position in its document and its sequence, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts of words, greedily matched word pieces, and words that cannot be tokenized."""
    pieces = read_word_pieces(resolve_tokenizer_path(WORD_PIECES_FILE, tokenizer_dir))
    return count_word_pieces(read_corpus_table(spark, data_dir, "documents"), pieces)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and hashes of each document's winnowing fingerprints."""
    return fingerprint_documents(read_corpus_table(spark, data_dir, "documents"))


def resampled_documents(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Return each document's importance weight relative to the benchmark texts and its rank in the 5% sample."""
    docs, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(docs, target, seed)


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each conversation prefix: the conversations sharing it, its continuations and the words saved."""
    return prefix_report(
        build_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def prefix_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest (`ends_sha256`) of the ids of the conversations that end there."""
    nodes = trie.nodes().join(
        hash_ids_by_group(trie.ends, "node_id", "conv_id"), "node_id", "left"
    )
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256))
    return nodes.withColumn("ends_sha256", digest).drop(
        "node_id", "parent_id", "sha256"
    )


def _predict_with_threshold(
    docs: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
