"""The training-data operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads ``documents``, ``embeddings``
or ``pages`` there, and runs its operator over the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    codes, digest, katz, language, lines, manifest, mixing, neighbours, shards, shingles, tokens, warc)
from cinerank.operators.ordering import with_positions
from cinerank.session import checkpoint_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, of: int) -> F.Column:
    # A fixed division of the rows by their id.
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by alike five-word shingles, with the class each belongs to."""
    return shingles.components(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    entries = neighbours.vectors(_table(spark, data_dir, "embeddings")).checkpoint()
    found = neighbours.search(entries.where("key % 100 = 0"), entries)
    return found.select("query_id", "rank", F.col("key").alias("vec_id"), "score")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each text is under a language model of four fifths of the documents."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold("doc_id", 5) == 1)
    return katz.score(docs)


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without lines that an earlier document holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    references = lines.references(docs).checkpoint()
    index = lines.insert(lines.new_index(spark, references.count()), references)
    kept = lines.keep_first(docs, lines.repeated_lines(index))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from WARC archives written for them."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives = warc.write_archives(warc.mark_revisits(_table(spark, data_dir, "pages")), folder, "2024-01-01T00:00:00Z")
    return warc.read_archives(archives, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def tokenized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's token ids and what they decode to, as digests."""
    model = tokens.read_model(tokens.default_model())
    encoded = tokens.decode(tokens.encode(_table(spark, data_dir, "documents"), model), model)
    return encoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def source_schedules(sources: DataFrame) -> DataFrame:
    """Schedules that weigh the sources, by name, 3, 1, 2 and so on in all.

    Every other source starts at half its weight and ends at one and a half
    times; the others go the opposite way.
    """
    weighed = with_positions(sources, "source").withColumn("whole", F.element_at(F.array(*map(F.lit, (2.0, 3.0, 1.0))), (F.col("position") % 3 + 1).cast("int")))
    early = F.when(F.col("position") % 2 == 0, 0.5).otherwise(1.5)
    knots = F.map_from_arrays(F.array(F.lit(0.0), F.lit(1.0)), F.array(early * F.col("whole"), (2 - early) * F.col("whole")))
    return weighed.select("source", F.explode(knots).alias("time", "weight"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, in training order."""
    sizes = mixing.measure(_table(spark, data_dir, "documents")).checkpoint()
    planned = mixing.plan(sizes, source_schedules(sizes.select("source").distinct()))
    return planned.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken", "positions")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's language by profiles learned from two thirds of the labelled documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 3) == 1
    profiles = language.learn(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), profiles).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's fingerprint beside that of an edited version and of another document."""
    return digest.compare_with_edits(_table(spark, data_dir, "documents"))


def traced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof in a manifest of all, which tells texts that lost their line ends.

    Half of the documents lose them, by their ids; ``verified`` is false for those
    that had any.
    """
    columns = ["source", "lang", "n_chars"]
    docs = _table(spark, data_dir, "documents").select("doc_id", *columns, "text")
    lost = F.when(_fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaf, revised = (manifest.digest([F.col("doc_id"), *map(F.col, columns), text]) for text in (F.col("text"), lost))
    leaves = docs.select(
        F.col("doc_id").alias("key"), F.col("source").alias("group"), leaf.alias("digest"),
        F.when(_fold("doc_id", 2) == 0, revised).alias("revised"))
    siblings = F.concat_ws("", F.zip_with("left", "right", lambda left, right: F.concat(left, right)))
    return manifest.trace(leaves).select(
        F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("version").alias("folded_root"), (F.col("version") == F.col("root")).alias("verified"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as four codes, with what they lose, also by label."""
    coded = codes.compress(_table(spark, data_dir, "embeddings"))
    rows = coded.rows.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error").checkpoint()
    labels = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.fingerprint(coded.codebooks)).alias("codebooks_sha256"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes, equal texts together."""
    return shards.assign(_table(spark, data_dir, "documents"), 16).select(
        F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
