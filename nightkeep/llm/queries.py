"""Jobs that run the corpus operators with production settings on full tables in a data directory.

Each job returns digests instead of token ids and decoded text, so two runs can be compared without
storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep.llm import bpe, packing
from nightkeep.llm.corpus import read_corpus_table
from nightkeep.llm.exact_dedup import exact_duplicates
from nightkeep.llm.extraction import extract_main_text
from nightkeep.llm.near_dedup import near_duplicates
from nightkeep.llm.neighbours import nearest_neighbours
from nightkeep.llm.quality import co_train
from nightkeep.llm.secret_scan import BASE_RULES, find_secrets
from nightkeep.llm.token_files import read_token_files, write_token_files
from nightkeep.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from nightkeep.llm.url_filter import ALLOW, BLOCK, SiteRule, apply_url_rules
from nightkeep.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
WINDOW = 2048
DEDUP_KEEP_POLICY = "largest"
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    return build_packed_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def build_packed_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with production settings and return chunks with token ids and a CRC-32."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return packing.pack_documents(
        documents, tokenizer_path, window=WINDOW, end_id=END_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a model on the labels and predict each document's probability of high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return co_train(documents, read_corpus_table(spark, data_dir, "labels")).score(
        documents
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(
        documents, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the blocklist patterns."""
    return apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES
    ).drop("glob")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated_words",
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets per base kind and list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id per group as kept."""
    groups = exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep=DEDUP_KEEP_POLICY
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token files, then read them back and return checksums."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(documents, tokenizer_path, output_dir, end_id=END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity 0.8)."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(queries, embeddings, N_NEIGHBOURS)
