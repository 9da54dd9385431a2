"""Predefined reports. Each takes a Spark session and a folder, and applies one operator to a whole table."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import (
    chat_format,
    embedding_dedup,
    jaccard_join,
    language_id,
    lexical_search,
    license_scan,
    mixing,
    packing,
    passage_dedup,
    prefix_trie,
    secret_scan,
    tokenizing,
    url_filter,
    vector_search,
)
from lapwise.llm.passage_index import PassageIndex
from lapwise.llm.url_filter import Rule
from lapwise.sources.parquet import require_table
from lapwise.sources.workspace import create_scratch_folder

URL_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]
# Weight of each source in the data mix. Unlisted sources default to 1.
SOURCE_WEIGHTS = {
    "src0": 6,
    "src1": 4,
    "src2": 3,
    "src3": 2,
    "src4": 2,
    "src18": 0.5,
    "src19": 0.25,
}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``embeddings``, ``pages``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(require_table(spark, folder, name))


def token_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most one sequence, with token ``ids`` and their checksum ``ids_crc32``."""
    tokenizer = tokenizing.load_tokenizer(TOKENIZER_FILE)
    chunks = tokenizing.tokenize_and_split(
        documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def source_rates(documents: DataFrame) -> DataFrame:
    """Compute the repetition rate each source needs to reach its share of ``SOURCE_WEIGHTS``."""
    return mixing.compute_repetition_rates(documents, SOURCE_WEIGHTS, other_weight=1)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using the rules, falling back to models trained on them."""
    return url_filter.filter_urls(
        read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95, and whether it is its cluster's representative."""
    return embedding_dedup.near_duplicates(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the pattern-matched spans, and a list of all spans.

    Pattern spans cover the whole match, so an assignment's span starts at its keyword.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, folder, "documents")
    identifiers = secret_scan.find_common_identifiers(documents)
    return secret_scan.find_secrets(
        documents, names=identifiers, whole_assignments=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("novel"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing.pack(
        token_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, among all vectors, for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join.similar_documents(
        read_table(spark, folder, "documents"), words=3, threshold=0.9
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter of the documents."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = language_id.train(documents.filter(~F.col("held_out")))
    return language_id.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch in which each source's share of the characters follows ``SOURCE_WEIGHTS``."""
    documents = read_table(spark, folder, "documents")
    return mixing.replicate(documents, source_rates(documents))


def source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each source's target weight with its achieved share in :func:`mixed_documents`."""
    documents = read_table(spark, folder, "documents")
    rates = source_rates(documents)
    return mixing.add_achieved_shares(mixing.replicate(documents, rates), rates)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates passages of 50+ bytes from earlier ones, and hash the remainder."""
    return _summarise_removed_passages(
        passage_dedup.remove_repeated_passages(
            read_table(spark, folder, "documents"), min_bytes=50
        )
    )


def repeated_passages_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute :func:`repeated_passages` incrementally in four batches, deduplicating each against the index so far."""
    documents = read_table(spark, folder, "documents")
    index = PassageIndex(spark, create_scratch_folder(spark), min_bytes=50)
    quartiles = (
        documents.agg(F.percentile_approx("doc_id", [0.25, 0.5, 0.75])).first()[0] or []
    )
    batch_no = sum(
        (
            F.when(F.col("doc_id") > upper_bound, 1).otherwise(0)
            for upper_bound in quartiles
        ),
        F.lit(0),
    )
    batches = [
        index.add(documents.filter(batch_no == batch))
        for batch in range(len(quartiles) + 1)
    ]
    return _summarise_removed_passages(reduce(DataFrame.union, batches))


def chat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Compute round-trip digests for each formatted conversation: its turns, text under the loss mask and size."""
    return chat_format.compute_round_trip_digests(
        chat_format.format_turns(read_table(spark, folder, "conversations"))
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents by BM25 for each benchmark item, as the likeliest sources of contamination."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"), k=20)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's license mention positions, mention and notice labels, and highest containment score."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_labels = F.col("mentions.label")
    active_notices = F.filter("notices", lambda notice: ~notice.superseded)
    return license_scan.scan_licenses(
        read_table(spark, folder, "documents"), threshold=0.8
    ).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(F.concat(mention_labels, active_notices.label)).alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix, with its conversation count and the words saved by sharing it."""
    return prefix_trie.prefix_trie(read_table(spark, folder, "conversations"))


def _summarise_removed_passages(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
