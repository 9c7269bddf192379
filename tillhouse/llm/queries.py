"""Predefined queries. Each applies one operator to a full table in a data directory and summarizes large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing, packing, personal_data, toxicity
from tillhouse.llm.corpus import read_table
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.repeated_passages import remove_repeated_passages
from tillhouse.llm.token_counts import token_count
from tillhouse.llm.token_files import read_tokens, write_tokens
from tillhouse.llm.tokenizing import WORD_BPE, Encoder, get_tokenizer_path
from tillhouse.llm.vector_search import top_k
from tillhouse.session import new_run_dir

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM quantised query JOIN quantised other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 80% similarity threshold over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th `vec_id`, with vectors quantized to steps of 1/64."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(F.abs(x) < 2.0**56, F.floor(64 * x.cast("double"))),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document for a mix sized at 150% of the corpus, ordered by first use."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sizes, mixing.assign_schedules_round_robin(sizes), budget=1.5, max_epochs=2
    )
    position_cols = [
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ]
    report = plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", *position_cols
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_run_dir(spark)
    encoder = Encoder.from_file(get_tokenizer_path(WORD_BPE), end_id=2, by_word=True)
    write_tokens(read_table(spark, data_dir, "documents"), output_dir, encoder)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using unigram segmentation over the SentencePiece vocabulary."""
    count = token_count("text", get_tokenizer_path(SENTENCEPIECE_MODEL))
    return read_table(spark, data_dir, "documents").select(
        "doc_id", count.alias("n_tokens")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece after packing into 4,096-token sequences."""
    return sequence_layout(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a hash of the rule spans, and all spans including discovered ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.DETECTION_RULES
        ],
        F.sha2(format_spans(filter_spans(*personal_data.DETECTION_RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte substrings that occur in earlier documents."""
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest example, training on the labels of two thirds of the ids."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    nearest = F.get("found.evidence", 0)
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "found.score",
        (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        nearest["doc_id"].alias("nearest_doc_id"),
        nearest["cosine"].alias("nearest_cosine"),
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the third that is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def sequence_layout(docs: DataFrame, position: Column | None = None) -> DataFrame:
    """Split and pack documents into 4,096-token sequences, replacing each piece's token ids with a checksum.

    If `position` gives the documents' training order, the sequences follow that order.
    """
    encoder = Encoder.from_file(get_tokenizer_path(WORD_BPE), end_id=1, by_word=True)
    pieces = (
        packing.tokenize_into_pieces(docs, encoder, position=position)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(
        pieces, order_by=None if position is None else "position"
    ).drop("position")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
