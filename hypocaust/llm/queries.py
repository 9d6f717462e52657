"""Queries that run each operator with its production settings over a full table of a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hypocaust.llm import chat
from hypocaust.llm.embedding_dedup import group_embeddings
from hypocaust.llm.frames import select_without_inlining, tokenizer_path
from hypocaust.llm.language import fit_languages, identify_language
from hypocaust.llm.lines import dedup_lines
from hypocaust.llm.neighbours import nearest_neighbours
from hypocaust.llm.packing import pack_pieces, tokenise_into_pieces
from hypocaust.llm.segmentation import decode_pieces, sample_pieces
from hypocaust.llm.simhash import group_near_duplicates
from hypocaust.llm.substrings import dedup_substrings
from hypocaust.llm.token_counts import count_tokens

CONTEXT_TOKENS = 2048
NUM_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20
MIN_COSINE = 0.98
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
WINDOW_WORDS = 20
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

COUNTING_TOKENIZER = "word_bpe_49k.json"
SAMPLING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format `conversations`, then hash the turns and loss text extracted from the result."""
    examples = chat.format_conversations(conversations)
    turns = chat.parse_turns(F.col("text")).alias("turns")
    parsed = select_without_inlining(
        examples, "*", turns, chat.extract_loss_text(F.col("segments")).alias("learned")
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "valid",
        "first_bad_turn",
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = count_tokens(
        read_table(spark, corpus_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_id(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    docs = read_table(spark, corpus_dir, "documents")
    automata = fit_languages(docs.filter(~_is_held_out()))
    predictions = identify_language(docs.select("doc_id", "text"), automata)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find inner-product nearest neighbours for ids that are multiples of QUERY_ID_MODULUS."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest_neighbours(vectors, query_vectors, NUM_NEIGHBOURS)


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep per group."""
    return group_embeddings(read_table(spark, corpus_dir, "embeddings"), MIN_COSINE)


def line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def sampled_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sample a segmentation of each document and check that it decodes to the original text."""
    model_file = tokenizer_path(SAMPLING_TOKENIZER)
    docs = decode_pieces(
        sample_pieces(read_table(spark, corpus_dir, "documents"), model_file),
        model_file,
    )
    return docs.select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    docs = read_table(spark, corpus_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise `docs` into pieces and add a CRC32 checksum of each piece's token ids."""
    pieces = tokenise_into_pieces(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, omitting token ids."""
    pieces = checksummed_pieces(read_table(spark, corpus_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256")
    return dedup_substrings(docs, WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", digest
    )
