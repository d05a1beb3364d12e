"""Jobs on the delivered tables of documents, vectors and pages; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.filter_audit import audit_filters, count_failures
from marquee.llm.fingerprints import fingerprint, likeness
from marquee.llm.language import fit_language_model, predict_language
from marquee.llm.lexical_search import rank_documents
from marquee.llm.line_dedup import dedup_lines
from marquee.llm.mixing import mix_sources, word_count
from marquee.llm.near_duplicates import near_duplicate_components
from marquee.llm.packing import pack_pieces, token_pieces
from marquee.llm.page_text import page_text
from marquee.llm.personal_data import BASE_KINDS, personal_data
from marquee.llm.sampling import held_out
from marquee.llm.staging import staged
from marquee.llm.token_counts import token_count
from marquee.llm.toxicity import fit_toxicity_model, toxicity_score
from marquee.llm.vector_search import top_k_neighbours

TOKEN_LIMIT = 512
TOXIC_FROM = 0.3
QUERY_EVERY = 100
VECTOR_SCALE = 1024
STRETCHES_PER_PARTITION = 8


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def _with_stretches(docs: DataFrame, stretches: int) -> DataFrame:
    """Cut ``docs`` into runs of neighbouring ids, each ended by the first row of the next run.

    Adds ``stretch`` and ``borrowed``. Within a stretch, ordered by descending
    id, every row but the borrowed one has its successor at hand; the last
    stretch borrows the very first row.
    """
    shares = [n / stretches for n in range(1, stretches)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10 * stretches).alias("b")).first()["b"] or []
    bounds = sorted(set(bounds), reverse=True)
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    stretch = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: order < b)) if bounds else F.lit(0)
    docs = docs.withColumn("stretch", stretch)
    heads = docs.groupBy("stretch").agg(F.max(order).alias("head")).orderBy("stretch").collect()
    borrowers = {row.head: heads[at - 1].stretch for at, row in enumerate(heads)}
    if not borrowers:
        return docs.withColumn("borrowed", F.lit(False))
    to = F.create_map(*[F.lit(x) for pair in borrowers.items() for x in pair])
    lent = docs.where(order.isin(list(borrowers))).withColumn("stretch", to[order])
    return docs.withColumn("borrowed", F.lit(False)).unionByName(lent.withColumn("borrowed", F.lit(True)))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and estimate how alike they are.

    The edited copy ends with the beginning of the next document (descending id)
    in place of its own second half, so the estimates can be held against known
    edits. A null text is empty; the last document's next one is the first.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    stretches = STRETCHES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _with_stretches(docs, stretches).withColumn("fingerprint", fingerprint(F.col("text")))
    following = Window.partitionBy("stretch").orderBy("borrowed", F.desc_nulls_last("doc_id"), "text")
    rows = (rows.withColumn("next_text", F.lead("text").over(following))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(following)).where(~F.col("borrowed"))
            .withColumn("n_chars", F.length("text").cast("long")))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), "
                    "substring(next_text, 1, int(n_chars div 2)))")
    rows = rows.select("doc_id", "n_chars", "fingerprint", "next_fingerprint", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                       fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                       likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix in which no source is passed over more than twice as often as another.

    One row per appearance of a document: its pass, its block, and the place of
    the block in the mixed stream. Every document appears at least once.
    """
    docs = _read(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    return mix_sources(staged(docs, "mix-documents"), F.col("n_words"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of three quarters of them."""
    docs = _read(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(F.col("doc_id").isNotNull() & ~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        predict_language(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))


def nearest_vectors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of every hundredth vector with all others, in whole numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (_read(spark, tables_dir, "embeddings").where(usable)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * VECTOR_SCALE)).alias("vector")))
    return top_k_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), k)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of them."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (_read(spark, tables_dir, "labels").where(F.col("doc_id").isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity_model(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", page_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the length of a short context."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          token_count(F.col("text"), _tokenizer("byte_bpe_50k.json", tokenizers)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id it is connected to by near fingerprints."""
    found = near_duplicate_components(_read(spark, tables_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that it holds first; alike lines elsewhere are gone."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_kept", "text")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences of 4096 tokens."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    packed = pack_pieces(token_pieces(docs, _tokenizer("word_bpe_49k.json", tokenizers)))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The documents that hold most of each benchmark item's telling words, best first."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"), k)


def quality_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from each language, at each step of every order of them.

    A: fewer than 200 words; B: under half of the words distinct; C: over 3 % capitals;
    D: markup signs; E: the text of a document with a smaller id.
    """
    counts = count_failures(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"))
    return audit_filters(counts, "ABCDE")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data lies in every document, with a digest of the spans that are certain by form."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda x: x.kind.isin(*BASE_KINDS))
    return docs.select("doc_id", *map(count, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"),
                       places(F.col("found")).alias("spans"), F.array_max("found.score").alias("highest_score"))
