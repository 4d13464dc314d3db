"""Queries that run each corpus operator over a full table, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cornerlot.llm.bpe import ByteBpe
from cornerlot.llm.chat import format_conversations, extract_loss_texts, parse_turns
from cornerlot.llm.exact_dedup import mark_exact_duplicates
from cornerlot.llm.frames import text_or_empty
from cornerlot.llm.impact_search import ImpactIndex
from cornerlot.llm.line_dedup import remove_repeated_chunks
from cornerlot.llm.packing import PackingConfig, pack_documents
from cornerlot.llm.pii import PII_KINDS, find_pii
from cornerlot.llm.quality import NeighbourClassifier
from cornerlot.llm.simhash import simhash_groups
from cornerlot.llm.tables import load, tokenizer_file
from cornerlot.llm.warc import read_warc, resolve_revisits, write_warc
from cornerlot.operators.partitioning import ensure_parallelism
from cornerlot.storage import new_folder_path

# Hold out a third of the documents from training to measure accuracy.
_HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus and report how much was removed per document."""
    return remove_repeated_chunks(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = find_pii(
        ensure_parallelism(load(spark, data_dir, "documents").select("doc_id", "text"))
    )
    return pii_df.selectExpr(
        "*", "filter(pii_spans, span -> NOT span.disguised) AS plain"
    ).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ],
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('pii_spans')} AS spans",
        "bigint(size(pii_spans) - size(plain)) AS n_disguised",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, then parse and hash each conversation's turns and loss text from the formatted output."""
    parsed_df = format_conversations(turns).select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            extract_loss_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("learned"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        _sha256(F.col("learned")).alias("loss_sha256"),
        "formatted_chars",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, with components quantized to 1/256."""
    # Components that are non-finite or too large to score exactly become NULL.
    quantize_expr = f"transform(embedding, x -> if(abs(double(x)) < {2**31}, floor(256 * double(x)), NULL))"
    vectors_df = load(spark, data_dir, "embeddings").selectExpr(
        "vec_id AS id", f"{quantize_expr} AS vector"
    )
    neighbours_df = ImpactIndex.build(vectors_df).search(
        vectors_df.filter("id % 50 = 0"), k=5, skip_own_id=True
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> NeighbourClassifier:
    """Fit a classifier on the ``quality`` column of the labels table, excluding held-out documents."""
    labels_df = (
        load(spark, data_dir, "labels")
        .filter(f"NOT {_HOLDOUT_PREDICATE}")
        .selectExpr("doc_id", "quality AS label")
    )
    return NeighbourClassifier.fit(load(spark, data_dir, "documents"), labels_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = ensure_parallelism(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    scored_df = fit_quality_classifier(spark, data_dir).classify(docs)
    return scored_df.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's multilingual BPE token count and digests of its token ids and decoded text."""
    tokenizer = ByteBpe.from_rank_file(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return tokenizer.round_trip(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and its component's smallest id (Hamming distance <= 2)."""
    groups_df = simhash_groups(
        ensure_parallelism(load(spark, data_dir, "documents")),
        shingle_words=3,
        max_distance=2,
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, then read them back and list their records."""
    folder = new_folder_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), folder)
    return resolve_revisits(read_warc(spark, folder)).drop("record_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the largest id and the number of documents with identical text."""
    marked_df = mark_exact_duplicates(
        load(spark, data_dir, "documents").withColumn(
            "text_sha256", _sha256(text_or_empty())
        )
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences and return one row per piece with its token ids and their checksum."""
    sequences_df = pack_documents(
        docs,
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir),
        PackingConfig(end_id=1),
    )
    piece_ids_expr = (
        "substr(token_bytes, int(4 * piece.offset + 1), int(4 * piece.length))"
    )
    pieces_df = sequences_df.selectExpr(
        "sequence_id",
        f"inline(transform(pieces, piece -> struct(piece, {piece_ids_expr} AS ids)))",
    )
    return pieces_df.toDF("sequence_id", "piece", "token_bytes").selectExpr(
        "piece.doc_id",
        "piece.start",
        "piece.length",
        "crc32(token_bytes) AS ids_crc32",
        "piece.doc_tokens",
        "sequence_id",
        "piece.offset",
        "token_bytes",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the positions of each document's tokens in the packed training sequences."""
    return packed_pieces(load(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_bytes"
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
